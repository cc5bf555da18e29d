"""What the trained operators share: a bounded sample of labelled rows, and scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.llm.frames import with_columns

#: Labelled documents that a model is trained on at most.
TRAINING_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with their ``label`` as a double: up to ``rows`` labelled ones, drawn by a
    hash of the id.

    The sample's ids are few enough to broadcast, so the documents aren't shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("labelled_id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(rows)
    )
    return docs.drop("label").join(F.broadcast(chosen), docs[doc_id] == chosen["labelled_id"]).drop("labelled_id")


def positive(probability: str = "probability") -> Column:
    """The probability of class 1 from a model's output."""
    return vector_to_array(F.col(probability))[1]


@dataclass
class ConstantModel:
    """Gives every document the same score, where there is nothing to learn from."""

    column: str
    value: float

    def score(self, docs: DataFrame, **_: str) -> DataFrame:
        return with_columns(docs, {self.column: F.lit(self.value)})


def split_sample(known: DataFrame, apart: Column) -> tuple[DataFrame, DataFrame] | float | None:
    """A labelled sample without and with the rows ``apart``.

    If either part lacks one of the labels, the whole sample is used for both.  If the whole sample
    does, the result is its only label, or None for an empty one.
    """
    found = known.groupBy("label", apart.alias("apart")).count().collect()
    labels = {r["label"] for r in found}
    if len(labels) < 2:
        return next(iter(labels), None)
    if len(found) < 4:
        return known, known
    return known.where(~apart), known.where(apart)

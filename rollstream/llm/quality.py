"""Quality of documents by co-training.

One classifier sees what a text says, the other what describes its page: language,
length and layout.  Each labels the unlabelled documents that it is surest of for the
other, over some rounds.  Their calibrated scores are combined for all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.llm.frames import stored
from rollstream.llm.labelled import TRAINING_ROWS, ConstantModel, labelled_sample, positive, split_sample

ROUNDS = 2
#: How sure a view must be of a document to pass its label on.
SURE = 0.95

TEXT_BINS = 2048
LANGUAGES = ["en", "de", "fr", "es"]


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def with_views(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the inputs of both views: ``counts`` of the text's words by hash and their
    ``variety``, and ``page``, numbers about the page."""
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    length = F.length(t)
    lines = F.regexp_count(t, F.lit("\n")) + 1
    page = [F.coalesce(F.col(f"`{lang}`") == code, F.lit(False)).cast("double") for code in LANGUAGES] + [
        F.log1p(length),
        F.log1p(lines),
        F.log1p(length / lines),
        _share(t, r"\p{Lu}"),
        _share(t, r"[^\p{L}\p{N}\s]"),
        _share(t, r"\s"),
    ]
    split = (
        docs.withColumn("page", array_to_vector(F.array(*[p.cast("double") for p in page])))
        .withColumn("tokens", F.split(t, r"(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}\s])|\s+"))
        .withColumn("variety", F.size(F.array_distinct("tokens")) / F.size("tokens"))
    )
    return HashingTF(inputCol="tokens", outputCol="counts", numFeatures=TEXT_BINS).transform(split).drop("tokens")


def _content(rows: DataFrame) -> DataFrame:
    """``rows`` of ``with_views`` with ``content``, the text view's features."""
    shares = Normalizer(inputCol="counts", outputCol="shares", p=2.0).transform(rows)
    return VectorAssembler(inputCols=["shares", "variety"], outputCol="content").transform(shares).drop("shares")


def _fit(view: str, rows: DataFrame) -> Model:
    return LogisticRegression(regParam=1e-3, maxIter=40, labelCol="label", featuresCol=view).fit(_content(rows).select("label", view))


@dataclass
class QualityModel:
    """Both trained views and the logistic regression that weighs their log-odds."""

    text: Model
    page: Model
    both: Model

    def score(self, docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
        """``docs`` and ``quality_score``, the probability that a document is good.

        Every row is scored; a NULL text counts as empty and a NULL language as unknown.
        """
        whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
        scored = self.both.transform(_odds(self.text, self.page, with_views(whole)))
        kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "quality_score"]
        return scored.select(*kept, positive().alias("quality_score"))


def _one_view(model: Model, rows: DataFrame, name: str) -> DataFrame:
    scored = model.transform(_content(rows))
    return scored.select(*rows.columns, positive().alias(name))


def _odds(text: Model, page: Model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``features``: the log-odds of both views."""
    both = _one_view(page, _one_view(text, rows, "by_text"), "by_page")
    odds = lambda c: F.log(F.greatest(F.col(c), F.lit(1e-6)) / F.greatest(1 - F.col(c), F.lit(1e-6)))
    both = both.withColumn("text_odds", odds("by_text")).withColumn("page_odds", odds("by_page"))
    return VectorAssembler(inputCols=["text_odds", "page_odds"], outputCol="features").transform(both).drop("by_text", "by_page")


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = ROUNDS, rows: int = TRAINING_ROWS
) -> QualityModel | ConstantModel:
    """Train on up to ``rows`` labelled documents and on all others that a view is sure of.

    A fifth of the labelled documents trains neither view; it calibrates the combination.
    If the sample has one label only, every document gets it as its score; without any labelled
    document the score is 1.
    """
    known = labelled_sample(docs.select("doc_id", "text", "lang"), labels, label, rows=rows)
    known = stored(with_views(known).drop("text", "lang"), "labelled")
    parts = split_sample(known, F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0)
    if not isinstance(parts, tuple):
        return ConstantModel("quality_score", 1.0 if parts is None else parts)
    train, calibrate = parts
    # The sample is small enough to broadcast; labels outside it are left unused.
    free = docs.select("doc_id", "text", "lang").join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
    free = stored(with_views(free).drop("text", "lang"), "unlabelled")

    text, page = _fit("content", train), _fit("page", train)
    for _ in range(rounds):
        lessons = []
        for teacher in (page, text):
            taught = _one_view(teacher, free, "p").where((F.col("p") >= SURE) | (F.col("p") <= 1 - SURE))
            lessons.append(taught.withColumn("label", F.round("p")).select(*train.columns))
        text, page = _fit("content", train.unionByName(lessons[0])), _fit("page", train.unionByName(lessons[1]))
    both = LogisticRegression(regParam=1e-3, labelCol="label").fit(_odds(text, page, calibrate))
    return QualityModel(text, page, both)

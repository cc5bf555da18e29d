"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table, and the folder
that holds ``labels``; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.frames import read_table, stored
from rollstream.llm.line_dedup import remove_boilerplate_lines
from rollstream.llm.packing import pack_documents
from rollstream.llm.quality import train_quality
from rollstream.llm.toxicity import train_toxicity
from rollstream.llm.weighted_minhash import keep_one_of_each_group
from rollstream.session import configure


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = train_quality(docs, read_table(configure(spark), folder, "labels"))
    return model.score(docs).where("quality_score >= 0.5").select(*docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic."""
    model = train_toxicity(docs, read_table(configure(spark), folder, "labels"))
    return model.score(docs).where("toxicity < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the lines that many sites repeat."""
    clean = remove_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    configure(spark)
    return keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    configure(spark)
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

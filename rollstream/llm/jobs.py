"""Jobs that apply the corpus operators to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.byte_pairs import encode_texts, token_digests
from rollstream.llm.dialogues import rotate_perspectives
from rollstream.llm.frames import read_table
from rollstream.llm.line_dedup import remove_boilerplate_lines
from rollstream.llm.main_text import extract_main_text
from rollstream.llm.packing import pack_documents
from rollstream.llm.prefix_forest import nearest
from rollstream.llm.quality import train_quality
from rollstream.llm.token_links import link_tokens
from rollstream.llm.toxicity import train_toxicity
from rollstream.llm.url_rules import judge_urls
from rollstream.llm.weighted_minhash import near_duplicates


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines that many sites repeat."""
    return remove_boilerplate_lines(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_digests(encode_texts(read_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents")).drop("ids")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training sample from each participant's view."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    scored = model.score(docs.select("doc_id", "text", "lang"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    The documents whose CRC-32 of the id is divisible by five are held out of training.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "group_id", "group_size")


#: Which pages a crawl keeps: hosts and paths with their verdicts.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page is allowed or blocked, and the rule that says so."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document in two vocabularies lie over each other."""
    return link_tokens(read_table(spark, folder, "documents"))

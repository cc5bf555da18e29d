"""Single odd inputs and tables without labels give defined results.  All texts are made up."""

import hashlib
import random

import pytest

import corpus_pipeline
from rollstream.llm.byte_pairs import encode_texts, token_digests
from rollstream.llm.main_text import PageTree
from rollstream.llm.packing import pack_documents
from rollstream.llm.quality import train_quality
from rollstream.llm.toxicity import train_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_malformed_sections_and_comments():
    for odd in ("<![foo[ x ]]>", "<![\n>", "<![if !IE]>", "<![CDATA[x]]>"):
        assert PageTree(f"<p>one</p>{odd}<p>two</p>").blocks == ["one", "two"], odd
    assert PageTree("<p>one</p><!-- two <p>three</p>").blocks == ["one"]
    assert PageTree("<p>one</p><script><!-- x</script><p>two</p>").blocks == ["one", "two"]
    assert PageTree("<p>one</p><![never closed").blocks[0] == "one"


def test_more_than_a_million_blanks(spark):
    text = "a" + " " * 1_300_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert token_digests(encode_texts(docs)).first()["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    pieces = pack_documents(docs).collect()
    assert sum(r["length"] for r in pieces) == pieces[0]["doc_tokens"]


@pytest.mark.parametrize("label, score", [(None, (1.0, 0.0)), (0, (0.0, 0.0)), (1, (1.0, 1.0))])
def test_nothing_to_learn_from(spark, label, score):
    docs = spark.createDataFrame([(1, "some text", "en", "s", 9), (2, None, None, None, 0)], DOCS)
    labels = spark.createDataFrame([] if label is None else [(1, label, label)], "doc_id long, quality int, toxic int")
    assert [r["quality_score"] for r in train_quality(docs, labels).score(docs).collect()] == [score[0]] * 2
    assert [r["toxicity"] for r in train_toxicity(docs, labels).score(docs).collect()] == [score[1]] * 2


def test_classifiers_tell_plain_cases_apart(spark):
    rng = random.Random(4)
    good = "the river runs past old houses where people sit and talk about their day".split()
    poor = "click win free $$$ >>> buy now !!! xx zz qq".split()
    rude = "you are a stupid idiot and your whole family is pathetic".split()
    rows, labels = [], []
    for i in range(240):
        words = rng.choices(poor if i % 4 == 0 else good, k=60) + (rng.choices(rude, k=12) if i % 4 == 1 else [])
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(i % 4 != 0), int(i % 4 == 1)))
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame(labels[:160], "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["quality_score"] for r in train_quality(docs, known).score(docs).collect()}
    toxic = {r["doc_id"]: r["toxicity"] for r in train_toxicity(docs, known).score(docs).collect()}
    held_out = range(160, 240)
    assert sum((quality[i] >= 0.5) == (i % 4 != 0) for i in held_out) >= 76
    assert sum((toxic[i] >= 0.5) == (i % 4 == 1) for i in held_out) >= 76


def test_pipeline_on_empty_tables(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []

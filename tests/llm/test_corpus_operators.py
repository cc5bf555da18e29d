"""Corpus operators on small tables that hold nulls, ties, repeated rows and long texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollstream.llm.byte_pairs import default_ranks, encode_texts, encoding
from rollstream.llm.components import connected_components
from rollstream.llm.dialogues import END, rotate_perspectives
from rollstream.llm.line_dedup import remove_boilerplate_lines
from rollstream.llm.main_text import PageTree, extract_main_text, labelled_pages, train_page_model
from rollstream.llm.packing import pack, pack_documents
from rollstream.llm.prefix_forest import nearest
from rollstream.llm.weighted_minhash import _joined, document_frequencies, keep_one_of_each_group, near_duplicates, weighted_jaccard, word_hashes
from rollstream.llm.winnowing import fingerprint, likeness

DOCS = "doc_id long, text string, source string, lines_after int"


def prose(seed: int, words: int = 200) -> str:
    """Made-up words, so that two seeds share nothing by chance."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def test_boilerplate_goes_and_copies_stay(spark):
    shared = "Read our terms of use"
    rows = [(i, f"{prose(i, 9)}\n{shared}\n{prose(-i, 9)}", f"site{i}", 0) for i in range(1, 13)]
    copy = f"{prose(99, 9)}\n{prose(98, 9)}\n{prose(97, 9)}"
    rows += [(100 + i, copy, f"site{i}", 0) for i in range(12)]  # one text copied whole to many sites
    rows += [(200, None, "x", 0), (201, "", None, None), (None, shared, None, 1), (1, rows[0][1], "site1", 0)]
    found = remove_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None and r["doc_id"] < 100:
            assert shared not in r["text"] and r["removed_lines"] == 1
        elif r["doc_id"] is not None and r["doc_id"] < 200:
            assert r["text"] == copy and r["removed_lines"] == 0
    assert {r["doc_id"]: r["text"] for r in found if r["doc_id"] in (200, 201, None)} == {200: None, 201: "", None: ""}


def test_shared_passages_go_and_edited_copies_stay(spark):
    passage = [f"Shared line {word} of all sites" for word in ("one", "two", "three", "four", "five")]
    rows = [(i, "\n".join([prose(i, 9), *passage, prose(-i, 9), "", "Set off by blank lines", "", prose(50 + i, 9)]), f"site{i}", 0) for i in range(1, 13)]
    copied = [prose(200 + i, 9) for i in range(8)]
    rows += [(100 + i, "\n".join([*copied[:4], prose(300 + i, 9), *copied[4:]]), f"site{i}", 0) for i in range(12)]
    texts = {r[0]: r[1] for r in rows}
    for r in remove_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect():
        i = r["doc_id"]
        assert r["text"] == ("\n".join([prose(i, 9), prose(-i, 9), "", "", prose(50 + i, 9)]) if i < 100 else texts[i])


def test_fingerprints_keep_the_match_guarantee(spark):
    run = prose(1, 8)  # five words and a window of four: eight words in a row must match
    rows = [(f"{prose(2, 30)} {run} {prose(3, 30)}", f"{prose(4, 51)} {run}"), (run, run), ("", None), ("!!", "??")]
    df = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert 0 < near[0] < 0.5 and near[1:] == [1.0, 1.0, 0.0]


def test_fingerprints_tell_a_short_text_s_edit_from_another_text(spark):
    rows = [(prose(i, n), prose(i + 100, n)) for n in (3, 4, 6, 9, 15, 40, 120) for i in range(5)]
    half = "substr(a, 1, length(a) - length(a) div 2) || substr(b, 1, length(a) div 2)"
    df = spark.createDataFrame(rows, "a string, b string").selectExpr("a", "b", f"{half} AS edited")
    a, b, edited = (fingerprint(F.col(c)) for c in df.columns)
    assert df.select((likeness(a, edited) > likeness(a, b)).alias("nearer")).where("NOT nearer").count() == 0


def test_search_finds_exact_neighbours_of_few_vectors(spark):
    rng = np.random.default_rng(0)
    good = rng.normal(size=(60, 8)).astype(float)
    good[1] = good[2] = good[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id IN (0, 3, 100)"), k=5, share=1.0).orderBy("query_id", "rank").collect()
    for q in (0, 3):
        distance = np.sqrt(((good - good[q]) ** 2).sum(axis=1))
        want = [int(i) for i in np.lexsort((np.arange(60), distance)) if i != q][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == want
    assert len(found) == 10
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_long_texts_encode_as_one(spark):
    # Runs of spaces and one endless word leave few places to cut.
    texts = [prose(5, 300), "a  b   c\n\n d's " * 90, "x" * 700, " " * 500 + "end", "日本語 ünï " * 60, "", None, prose(5, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in encode_texts(docs, chunk=100, overlap=40).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["ids"], dtype="<u4").tolist() == encoding(default_ranks()).encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]).decode() == (text or "")


def test_extraction_on_unseen_and_broken_pages(spark):
    model = train_page_model()
    wrong = total = 0
    for html in labelled_pages(100, seed=41):
        tree = PageTree(html)
        for element, p in zip(tree.elements, model.marginals(tree)):
            if element.texts:
                total, wrong = total + 1, wrong + ((p > 0.5) != element.label)
    assert wrong < 0.04 * total
    page = "<nav><a href=/>Home</a></nav><article><p>One &amp;\n two <b>words</b> of some text.<p>More of it stands here.</article><footer>&copy; us</footer>"
    rows = [(1, page), (2, None), (3, ""), (4, "<div <p>><"), (5, page)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), model=model).collect()}
    assert found[1] == found[5] == "One & two words of some text.\nMore of it stands here."
    assert found[2] == found[3] == "" and len(found) == 5


def test_pages_go_on_after_an_open_head_and_a_closed_drawing():
    pages = [
        "<html><head><title>Name</title><meta charset=utf-8><body><p>Text",
        "<head><title>Name</title><style>p {}</style><p>Text",
        "<head><title>Name</title>Text",
        "<head><title>Name</title></head><body><svg/><p>Text",
        "<svg><svg/>drawn</svg><datalist><option>One<option>Two</datalist><p>Text",
    ]
    assert [PageTree(page).blocks for page in pages] == [["Text"]] * 5


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_near_duplicates_of_small_and_large_groups(spark):
    base = prose(7).split()
    edited = [" ".join(base[:i] + ["edited"] + base[i + 1 :]) for i in range(0, 200, 4)]  # 50 near copies: a large bucket
    rows = [(i, t) for i, t in enumerate([*edited, edited[0], prose(8), prose(9), None, ""])] + [(None, prose(10)), (51, prose(8))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs).collect()}
    assert all(groups[i] == 0 for i in range(51))
    assert groups[51] == 51 and groups[52] == 52 and groups[53] == groups[54] == 53 and groups[None] is None
    kept = [r["doc_id"] for r in keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == [0, 51, 52, 53, None]


def test_crowded_buckets_lose_no_link(spark):
    # Texts around one original, each with a partner that is near it but not near the original.
    base = prose(11, 400).split()
    rows = []
    for i in range(60):
        near = list(base)
        near[i * 6 : i * 6 + 30] = prose(1000 + i, 30).split()
        far = list(near)
        at = (i * 6 + 200) % 360
        far[at : at + 30] = prose(2000 + i, 30).split()
        rows += [(2 * i, " ".join(near)), (2 * i + 1, " ".join(far))]
    rows.append((1000, " ".join(base)))
    texts = [word_hashes(t) for _, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cells = document_frequencies(docs)
    pairs = [(i, j) for i in range(len(rows)) for j in range(i)]
    alike = weighted_jaccard([texts[i] for i, _ in pairs], [texts[j] for _, j in pairs], cells)
    group = list(range(len(rows)))
    for (i, j), s in zip(pairs, alike):
        if s >= 0.8 and group[i] != group[j]:
            group = [group[j] if g == group[i] else g for g in group]
    assert _same_groups(_joined(texts, cells, 0.8), group)
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs).collect()}
    assert _same_groups([found[i] for i, _ in rows], group)


def _same_groups(a, b) -> bool:
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_packing_covers_every_token_once(spark):
    lengths = np.array([1, 5000, 1024, 700, 700, 700, 3, 1023])
    pieces, count = pack(lengths)
    for d, n in enumerate(lengths):
        at = 0
        for _, start, length, _, _ in sorted(p for p in pieces if p[0] == d):
            assert start == at
            at += length
        assert at == n
    for s in range(count):
        at = 0
        for offset, length in sorted((p[4], p[2]) for p in pieces if p[3] == s):
            assert offset == at
            at += length
        assert 0 < at <= 1024
    docs = spark.createDataFrame([(1, None), (1, None), (None, "<|endoftext|> word"), (2, prose(3, 900))], "doc_id long, text string")
    packed = pack_documents(docs).collect()
    from tokenizers import Tokenizer

    from rollstream.llm.packing import default_tokenizer

    ids = lambda t: Tokenizer.from_file(default_tokenizer()).encode(t, add_special_tokens=False).ids + [0]
    for key, text in ((None, "<|endoftext|> word"), (2, prose(3, 900))):
        mine = sorted((r for r in packed if r["doc_id"] == key), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(bytes(r["ids"]) for r in mine), dtype="<u4").tolist() == ids(text)
    assert [r["doc_tokens"] for r in packed if r["doc_id"] == 1] == [1, 1]


def test_every_participant_gets_a_view(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "cat", "Oh"), (2, None, None, "?"), (None, 1, "ann", "Lost")]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r["conv_id"], r["perspective"]) for r in found} == {(1, "ann"), (1, "bob"), (1, "cat"), (2, "unknown"), (None, "ann")}
    ann = next(r for r in found if (r["conv_id"], r["perspective"]) == (1, "ann"))
    assert [ann["sample"][s : s + n] for s, n in ann["targets"]] == ["Hi" + END]
    assert "system\nBe kind." in ann["sample"] and "user name=cat\nOh" in ann["sample"]


def test_long_dialogues_are_whole_for_everyone(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Only once")] + [(1, i, ("bob", "cat")[i % 2], f"Turn {i}") for i in range(2, 600)]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    for view in ("ann", "bob", "cat"):
        parts = sorted((r for r in found if r["perspective"] == view), key=lambda r: r["part"])
        role = lambda who: who if who == "system" else "assistant" if who == view else f"user name={who}"
        assert "".join(r["sample"][r["carried"] :] for r in parts) == "".join(f"<|im_start|>{role(who)}\n{text}{END}" for _, _, who, text in rows)
        assert len(parts) == 3 and all(r["sample"].startswith("<|im_start|>system\nBe kind.") for r in parts)
        assert [r["sample"][s : s + n] for r in parts for s, n in r["targets"]] == [text + END for _, _, who, text in rows if who == view]


@pytest.mark.parametrize("make", [near_duplicates, remove_boilerplate_lines, encode_texts, pack_documents])
def test_empty_tables_give_empty_results(spark, make):
    assert make(spark.createDataFrame([], DOCS)).count() == 0

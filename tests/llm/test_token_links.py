"""Alignment of two vocabularies against a plain reading of its rules."""

import hashlib
import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from rollstream.llm import token_links
from rollstream.llm.byte_pairs import encode_plain
from rollstream.llm.packing import default_tokenizer, fast_encoding
from rollstream.llm.token_links import _piece_model, default_pieces, link_tokens, merge_counts

#: Made-up texts with what tends to go wrong: signs of other scripts, white space, strings of special tokens.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the  quick\n\nbrown\tfox", "¿Dónde está el niño? 😀 日本語", "<|endoftext|> and <s> are text",
    "", None, "has a ▁ sign", " ", "x", "aaaaaaaaaaaaaaaa", "The quick brown fox jumps over the lazy dog.", "don't stop, it's 1234567",
]


def plainly(texts):
    """Rows by the rules: spans of bytes per token, all overlapping pairs, counts over documents."""
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    coder = fast_encoding(default_tokenizer())
    model, names = _piece_model(default_pieces())
    docs = []
    for text in texts:
        sides = [[], []]
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
            cuts = [[coder.decode_single_token_bytes(i) for i in a], [names[i] for i in b]]
            if all(b"".join(c) == (" " + text).encode() for c in cuts):
                for side, ids, parts in zip(sides, (a, b), cuts):
                    at = 0
                    for i, part in zip(ids, parts):
                        side.append((i, at, at + len(part)))
                        at += len(part)
        docs.append(sides)
    links = [[(a[0], b[0]) for a in x for b in y if a[1] < b[2] and b[1] < a[2]] for x, y in docs]
    count = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for (x, y), found in zip(docs, links):
        ends = sorted({a[2] for a in x} & {b[2] for b in y})
        groups = [
            "|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (x, y)) for low, high in zip([0, *ends], ends)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(x), len(y), len(ends), len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), digest))
    return rows


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in link_tokens(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plainly(texts)


def test_links_follow_the_rules(spark):
    check(spark, TEXTS)


def test_many_small_runs(spark, medium, monkeypatch):
    # The settings reach the tasks with the pickled functions of a module that they can't import.
    from pyspark import cloudpickle

    monkeypatch.setattr(token_links, "RUN_LINKS", 100)
    monkeypatch.setattr(token_links, "TEXT_BYTES", 50)
    monkeypatch.setattr(token_links, "FAN_IN", 2)
    cloudpickle.register_pickle_by_value(token_links)
    try:
        texts = [r["text"] for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).where("n_chars < 300").limit(40).collect()]
        check(spark, texts + TEXTS)
    finally:
        cloudpickle.unregister_pickle_by_value(token_links)


def test_empty_table(spark):
    assert link_tokens(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_merge_adds_up_counts():
    rng = np.random.default_rng(3)
    runs, total = [], Counter()
    for _ in range(9):
        pairs = np.unique(rng.integers(0, 5, 12) << token_links.SECOND_BITS | rng.integers(0, 6, 12))
        counts = rng.integers(1, 9, len(pairs))
        runs.append(np.stack([pairs, counts]))
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
    assert merge_counts(runs).T.tolist() == [list(x) for x in sorted(total.items())]


def test_very_long_white_space():
    coder = fast_encoding(default_tokenizer())
    for blanks in (" " * 150_000, "\n" * 100_001, " " * 99_999 + "\t "):
        for text in (f"a{blanks}b", blanks, f"a{blanks}", f"{blanks}b c"):
            assert encode_plain(coder, text).tolist() == coder.encode_ordinary(text)
    assert coder.decode_bytes(encode_plain(coder, "a" + " " * 1_500_000 + "b").tolist()) == b"a" + b" " * 1_500_000 + b"b"

"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstream.llm.frames import stored

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Code points per chunk of a long text, and how far a chunk runs into the next.
CHUNK = 50_000
OVERLAP = 2_000


#: White space this long overflows the stack of the tokenizer's split pattern.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(ranks_path: str):
    """The encoding of a rank file, loaded once per Python process."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _splitter():
    import regex

    return regex.compile(SPLIT_PATTERN)


def encode_plain(coder, text: str, special: str | tuple = ()) -> np.ndarray:
    """The ids of ``text`` by a ``tiktoken`` encoding.

    The strings of special tokens are plain text unless ``special`` is ``"all"``.  Very long white space, which
    the split pattern takes as one piece up to its last character or the end of the text, is encoded
    as that piece.
    """
    some = lambda part: coder.encode_to_numpy(part, allowed_special=special or set(), disallowed_special=())
    parts, at = [], 0
    for blanks in LONG_BLANKS.finditer(text) if len(text) >= 100_000 else ():
        end = blanks.end() - (blanks.end() < len(text))
        parts.append(some(text[at : blanks.start()]))
        parts.append(np.array(coder._encode_single_piece(text[blanks.start() : end]), np.uint32))
        at = end
    parts.append(some(text[at:]))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _sync_points(text: str, start: int, low: int, high: int) -> list[int]:
    """Ends of pre-tokens of a chunk at document positions from ``low`` to ``high``.

    Only ends after a character that isn't white space count: there both the text
    before and the text after split alone as they do together.  The chunk's last
    pre-token may be cut off and doesn't count.
    """
    ends = [m.end() for m in _splitter().finditer(text)]
    return [start + e for e in ends[:-1] if low <= start + e <= high and not text[e - 1].isspace()]


def _chunk_rows(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks ``(doc, at, start, text)`` of long texts."""
    at = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int")))
    return docs.select("doc", "text", at.alias("at")).select(
        "doc",
        "at",
        (F.col("at") * chunk).alias("start"),
        F.substring(F.col("text"), F.col("at") * chunk + 1, F.lit(chunk + overlap)).alias("text"),
    )


def _pieces(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Long texts cut into pieces ``(doc, at, text)`` that encode one by one as the whole does.

    Every chunk is pre-tokenised by itself.  Where it overlaps the next chunk, the
    first pre-token end that both found is a place from which both split alike; the
    document is cut there.  Chunks without such a place stay together.
    """
    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            heads, tails = [], []
            for start, text in zip(rows["start"], rows["text"]):
                heads.append(_sync_points(text, start, start + 1, start + overlap) if start else [])
                tails.append(_sync_points(text, start, start + chunk + 1, start + chunk + overlap))
            yield rows[["doc", "at"]].assign(heads=heads, tails=tails)

    found = _chunk_rows(docs, chunk, overlap).mapInPandas(
        ends, "doc long, at int, heads array<long>, tails array<long>"
    )
    order = Window.partitionBy("doc").orderBy("at")
    cut = F.array_min(F.array_intersect("tails", F.lead("heads").over(order)))
    cuts = found.select("doc", cut.alias("cut")).where("cut IS NOT NULL").groupBy("doc").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    bounds = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("cuts", F.array().cast("array<long>")))
    return (
        docs.join(cuts, "doc", "left")
        .select("doc", "text", bounds.alias("starts"))
        .select("doc", "text", "starts", F.posexplode("starts").alias("at", "start"))
        .select(
            "doc",
            "at",
            F.substring(
                F.col("text"),
                (F.col("start") + 1).cast("int"),
                (F.coalesce(F.get("starts", F.col("at") + 1), F.length("text")) - F.col("start")).cast("int"),
            ).alias("text"),
        )
    )


def _encoded(rows: DataFrame, keys: str, ranks_path: str) -> DataFrame:
    """``rows`` with ``text`` encoded: the key columns, ``ids`` as little-endian
    32-bit integers and ``decoded``, the bytes that the ids stand for."""
    names = [part.split()[0] for part in keys.split(",")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoding(ranks_path)
        for rows in batches:
            for low in range(0, len(rows), 500):
                some = rows.iloc[low : low + 500]
                ids = [encode_plain(coder, text) for text in some["text"]]
                yield some[names].assign(
                    ids=[x.astype("<u4").tobytes() for x in ids],
                    decoded=[decode(x.tolist(), ranks_path) for x in ids],
                )

    return rows.select(*names, "text").mapInPandas(encode, f"{keys}, ids binary, decoded binary")


def decode(ids: list[int], ranks_path: str) -> bytes:
    """The bytes of all ids, one after the other."""
    return encoding(ranks_path).decode_bytes(ids)


def encode_texts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    ranks_path: str | None = None,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Encode every text whole and decode it again: ``doc_id, ids, decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text's
    bytes rebuilt from them.  A text of at most ``chunk`` code points is encoded in
    one go; a longer one in pieces that many tasks work on.  A NULL text counts as
    empty and gives empty binaries.  One row per input row, repeated ones included.
    """
    ranks_path = ranks_path or default_ranks()
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    short = _encoded(rows.where(F.length("text") <= chunk), f"id {id_type}", ranks_path)
    # Rows get a number of their own, as ids may repeat.  It is stored, since a
    # second evaluation could number them differently.
    long = stored(rows.where(F.length("text") > chunk).withColumn("doc", F.monotonically_increasing_id()), "long-texts")
    pieces = _encoded(_pieces(long, chunk, overlap), "doc long, at int", ranks_path)
    whole = (
        pieces.groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("at", "ids", "decoded"))).alias("parts"))
        .select("doc", _joined("ids").alias("ids"), _joined("decoded").alias("decoded"))
        .join(long.select("doc", "id"), "doc")
        .select("id", "ids", "decoded")
    )
    return short.unionByName(whole).withColumnRenamed("id", doc_id)


def _joined(field: str) -> Column:
    """The binaries of all parts as one; hexadecimal text carries them, as
    ``array_join`` takes no binaries."""
    return F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p[field])), ""))


def token_digests(encoded: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Number of tokens and SHA-256 of ids and decoded bytes of each document."""
    return encoded.select(
        doc_id,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

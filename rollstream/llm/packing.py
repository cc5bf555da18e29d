"""Packing of tokenised documents into training sequences of even cost."""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.llm.byte_pairs import SPLIT_PATTERN, encode_plain

#: Tokens per sequence; documents that are packed together in one task.
SEQUENCE = 1024
GROUP_DOCS = 4096

#: Cost of a piece of n tokens: LINEAR * n for the layers that see each token alone,
#: and QUADRATIC * n * n for attention within the piece.
LINEAR = 1.0
QUADRATIC = 1 / 1024

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, cost double"
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """Bytes by the characters that a byte-level vocabulary file writes them as:
    printable ones stand for themselves, the others follow from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def fast_encoding(tokenizer_path: str):
    """The byte-level BPE of a ``tokenizers`` file in the faster ``tiktoken`` library.

    In such a vocabulary ids follow the order of the merges, which makes them ranks;
    both libraries then give the same ids.
    """
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    table = _byte_of()
    ranks = {bytes(table[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("fast", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _cost(length: float) -> float:
    return LINEAR * length + QUADRATIC * length * length


def pack(lengths: np.ndarray, room: int = SEQUENCE) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces ``(document, start, length, sequence, offset)`` and the number of sequences.

    Every full ``room`` of a document is a sequence of its own.  What remains goes,
    longest first, to the sequence of lowest cost that has room for it.  There are
    just as many sequences as the remainders fill; one that fits nowhere is cut over
    the cheapest sequences with room left.
    """
    pieces = [(d, i * room, room, 0, 0) for d, n in enumerate(lengths) for i in range(n // room)]
    pieces = [(d, start, n, s, 0) for s, (d, start, n, _, _) in enumerate(pieces)]
    whole = len(pieces)
    rest = lengths % room
    count = math.ceil(int(rest.sum()) / room)
    free, cost = np.full(count, room), np.zeros(count)
    for d in np.argsort(-rest, kind="stable"):
        left, start = int(rest[d]), int(lengths[d] - rest[d])
        while left:
            fits = np.flatnonzero(free >= left)
            at = fits if len(fits) else np.flatnonzero(free)
            s = int(at[np.argmin(cost[at])])
            n = min(left, int(free[s]))
            pieces.append((int(d), start, n, whole + s, room - int(free[s])))
            free[s] -= n
            cost[s] += _cost(n)
            left, start = left - n, start + n
    return pieces, whole + count


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    end_id: int = 0,
    room: int = SEQUENCE,
) -> DataFrame:
    """Tokenise all texts and pack them into sequences of at most ``room`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` of the piece
    in the document's ids, their CRC-32, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``cost``, and ``ids`` as little-endian 32-bit integers.  A document's
    ids end with ``end_id``; a NULL text has that id alone.  Repeated rows are packed
    as often as they come, and rows with a NULL id too.

    Documents are dealt at random into groups of about ``GROUP_DOCS``, which are packed
    side by side; each group leaves less than one sequence of room unused.
    """
    path = tokenizer_path or default_tokenizer()
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = fast_encoding(path)
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.iloc[low : low + 500]
                ids = [np.append(encode_plain(coder, t, "all"), end_id).astype("<u4").tobytes() for t in some["text"]]
                yield pd.DataFrame({"id": some["id"], "ids": ids})

    groups = max(1, math.ceil(docs.count() / GROUP_DOCS))
    # The bytes of the ids deal out rows with equal or missing document ids too.
    dealt = rows.mapInPandas(tokenise, f"id {id_type}, ids binary").withColumn(
        "pack", F.pmod(F.xxhash64("id", "ids"), F.lit(groups))
    )

    def assign(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "ids"], kind="stable").reset_index(drop=True)
        lengths = group["ids"].map(len).to_numpy() // 4
        pieces, _ = pack(lengths, room)
        out = pd.DataFrame(pieces, columns=["d", "start", "length", "sequence_id", "offset"])
        out["ids"] = [group["ids"][d][4 * s : 4 * (s + n)] for d, s, n in zip(out["d"], out["start"], out["length"])]
        out["ids_crc32"] = out["ids"].map(zlib.crc32)
        out["doc_tokens"] = lengths[out["d"]]
        out["id"] = group["id"].to_numpy()[out["d"]]
        out["sequence_id"] += int(key[0]) << 32
        out["cost"] = _cost(out["length"].astype(float))
        return out.drop(columns="d")

    packed = dealt.groupBy("pack").applyInPandas(assign, f"id {id_type}, {PIECES}, ids binary")
    return packed.withColumnRenamed("id", doc_id)

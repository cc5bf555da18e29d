"""How the tokens of two vocabularies lie over each other, and which pairs belong together.

Both vocabularies cut the same bytes.  Tokens are linked where their bytes overlap; the count
of a pair of ids is the number of documents that hold it linked.  There are about as many
records ``(pair, document)`` as tokens, so they are counted outside memory: each task deals its
records by the low digits of the first id into radix buckets, and writes them as sorted, zstd-
compressed runs.  The runs of a bucket are merged over a heap, first id by first id, so the
highest count of each first id is known as soon as its pairs are merged.  The counts then pass
over the runs once more and give each document its share.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.llm.byte_pairs import encode_plain
from rollstream.llm.frames import stored
from rollstream.llm.packing import default_tokenizer, fast_encoding

#: A link is sorted as one number: 6 bits of radix (the first id's low digits), its 12
#: other bits, 18 bits of the second id and 27 bits for the document's place in the run.
RADIX_BITS, HIGH_BITS, SECOND_BITS, SLOT_BITS = 6, 12, 18, 27
BUCKETS = 1 << RADIX_BITS

#: Links held in memory before a run is written, and bytes of text aligned in one go.
RUN_LINKS = 2_000_000
TEXT_BYTES = 1_000_000

#: Runs that are merged in one go.
FAN_IN = 64


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def _piece_model(path: str):
    """The second vocabulary's model and the bytes of each of its tokens."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
    ]


@lru_cache(maxsize=1)
def _digits() -> np.ndarray:
    """The decimal digits of every id, filled up with zero bytes, and room for a separator."""
    size = 1 << (RADIX_BITS + HIGH_BITS)
    shown = np.array([str(i).encode() for i in range(size)], "S7")
    return shown.view(np.uint8).reshape(size, 7)


def align(first: list[np.ndarray], second: list[np.ndarray], first_sizes: np.ndarray, second_sizes: np.ndarray) -> dict:
    """Links and groups of some documents, each given by its ids in two vocabularies.

    Both id lists of a document stand for the same bytes, of which ``first_sizes`` and
    ``second_sizes`` give the number per id.  Returns the linked ids ``a`` and ``b``, the number of
    links and groups per document, and the SHA-256 of each document's groups.
    """
    a, b = np.concatenate(first).astype(np.int64), np.concatenate(second).astype(np.int64)
    a_ends, b_ends = np.cumsum(first_sizes[a]), np.cumsum(second_sizes[b])
    n_a, n_b = np.array([len(x) for x in first]), np.array([len(x) for x in second])
    stops = a_ends[np.cumsum(n_a) - 1]  # where each document ends

    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    again = np.concatenate([ends[1:] == ends[:-1], [False]])
    common, ends = ends[again], ends[~again]
    of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)

    # Groups as text: the tokens of either side in order, each with the sign behind it.
    a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    a_before = np.concatenate([[0], np.cumsum(np.bincount(a_group, minlength=len(common)))])
    b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group, minlength=len(common)))])
    text = np.zeros((len(a) + len(b), 7), np.uint8)
    a_rows, b_rows = np.arange(len(a)) + b_before[a_group], np.arange(len(b)) + a_before[b_group + 1]
    text[a_rows], text[b_rows] = _digits()[a], _digits()[b]
    text[a_rows, 6] = np.where(common[a_group] == a_ends, ord("|"), ord(","))
    text[b_rows, 6] = np.where(common[b_group] == b_ends, ord(";"), ord(","))
    rows = np.cumsum(n_a + n_b)
    text[rows - 1, 6] = 0
    starts = rows - n_a - n_b
    return {
        "a": a[of_a],
        "b": b[of_b],
        "links": np.diff(np.searchsorted(ends, stops, "right"), prepend=0),
        "groups": np.diff(np.searchsorted(common, stops, "right"), prepend=0),
        "sha256": [hashlib.sha256(text[s:e].tobytes().translate(None, b"\0")).hexdigest() for s, e in zip(starts, rows)],
    }


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(x.astype("<u4").tobytes() for x in arrays), 1)


def _unpacked(data: bytes) -> np.ndarray:
    """Two arrays of the same length, as rows."""
    return np.frombuffer(zstandard.decompress(data), "<u4").reshape(2, -1).astype(np.int64)


def sorted_runs(keys: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """A run per bucket from the links ``keys``: ``(bucket, pairs, records)``.

    ``pairs`` holds the pairs in order and the number of documents of each, ``records`` the
    document of each pair's links and how many there are.
    """
    keys = np.sort(keys)
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(at, append=len(keys)), keys[at]
    slots, pairs = keys & ((1 << SLOT_BITS) - 1), keys >> SLOT_BITS
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    docs, pairs = np.diff(first, append=len(keys)), pairs[first]
    edges = np.searchsorted(pairs, np.arange(BUCKETS + 1) << (HIGH_BITS + SECOND_BITS))
    first = np.append(first, len(keys))
    for bucket in range(BUCKETS):
        low, high = edges[bucket], edges[bucket + 1]
        if low < high:
            inside = slice(first[low], first[high])
            yield (
                bucket,
                _packed(pairs[low:high] & ((1 << (HIGH_BITS + SECOND_BITS)) - 1), docs[low:high]),
                _packed(slots[inside], times[inside]),
            )


def merge_counts(runs: list[np.ndarray]) -> np.ndarray:
    """Sorted runs of pairs and counts as one, in which each pair stands once.

    The heap holds the next first id of each run; all runs that have the lowest one give
    their pairs of it.
    """
    cuts, heap, merged = [], [], []
    for number, (pairs, _) in enumerate(runs):
        sides = pairs >> SECOND_BITS
        starts = np.flatnonzero(np.diff(sides, prepend=-1))
        cuts.append((sides[starts].tolist(), [*starts.tolist(), len(pairs)]))
        heap.append((cuts[-1][0][0], number, 0))
    heapq.heapify(heap)
    while heap:
        side, parts = heap[0][0], []
        while heap and heap[0][0] == side:
            _, number, k = heap[0]
            sides, starts = cuts[number]
            parts.append(runs[number][:, starts[k] : starts[k + 1]])
            if k + 1 < len(sides):
                heapq.heapreplace(heap, (sides[k + 1], number, k + 1))
            else:
                heapq.heappop(heap)
        if len(parts) > 1:
            both = np.concatenate(parts, axis=1)
            pairs, where = np.unique(both[0], return_inverse=True)
            parts = [np.stack([pairs, np.bincount(where, weights=both[1]).astype(np.int64)])]
        merged.append(parts[0])
    return np.concatenate(merged, axis=1)


def _counted(runs: DataFrame, n_runs: int) -> DataFrame:
    """One row per bucket with all its pairs and their counts: ``bucket, pairs``.

    At most about ``FAN_IN`` runs are merged at a time; what comes out is merged again.
    A bucket's pairs are bounded by the sizes of the two vocabularies.
    """
    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        merged = merge_counts([_unpacked(data) for data in rows["pairs"]])
        return pd.DataFrame({"bucket": [key[0]], "run": [key[1]], "pairs": [_wide(merged)]})

    left = runs.select("bucket", "run", "pairs")
    while True:
        n_runs = math.ceil(n_runs / FAN_IN)
        left = left.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(n_runs)))
        left = left.groupBy("bucket", "run").applyInPandas(merge, "bucket int, run bigint, pairs binary")
        if n_runs <= 1:
            return left.select("bucket", "pairs")
        left = stored(left, "merged-counts")


def _wide(merged: np.ndarray) -> bytes:
    if merged[1].max() >= 1 << 32:
        raise ValueError("a pair is linked in more than 2^32 documents")
    return _packed(*merged)


def _shares(rows: DataFrame) -> DataFrame:
    """What each bucket adds to the documents of each run: ``run, best, total``.

    ``rows`` come sorted by bucket and slice, the bucket's counts (run -1) before its runs.
    """
    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = docs = highest = np.zeros(0, np.int64)
        for batch in batches:
            out = []
            for run, data, records in zip(batch["run"], batch["pairs"], batch["records"]):
                if run == -1:
                    pairs, docs = _unpacked(data)
                    starts = np.flatnonzero(np.diff(pairs >> SECOND_BITS, prepend=-1))
                    highest = np.repeat(np.maximum.reduceat(docs, starts), np.diff(starts, append=len(pairs)))
                    continue
                own, counts = _unpacked(data)
                slots, times = _unpacked(records)
                at = np.repeat(np.searchsorted(pairs, own), counts)
                best = np.bincount(slots, weights=times * (docs[at] == highest[at])).astype("<i8")
                total = np.bincount(slots, weights=times * docs[at]).astype("<i8")
                out.append((run, zstandard.compress(np.stack([best, total]).tobytes(), 1)))
            yield pd.DataFrame(out, columns=["run", "shares"])

    return rows.mapInPandas(share, "run bigint, shares binary")


def link_tokens(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    pieces_path: str | None = None,
) -> DataFrame:
    """Align the tokens of every whole text in two vocabularies.

    The first is a byte-level BPE (a ``tokenizers`` file), which encodes a space and the text; the
    second a ``sentencepiece`` model, which puts that space itself.  Strings of special tokens in a text
    are plain text.  Returns one row per input row:

    - ``n_a``, ``n_b``: tokens in either vocabulary;
    - ``n_groups``: the smallest parts that both cut out alike, and ``groups_sha256``, the digest of their
      ids written as ``a1,a2|b1;a3|b2``;
    - ``n_links``: pairs of tokens whose bytes overlap;
    - ``n_best``: links whose pair is in as many documents as any pair of its first id;
    - ``count_sum``: over all links, the number of documents that hold the pair linked.

    A text that is NULL, empty or changed by the second vocabulary has no tokens: its numbers are
    0 and its digest is an empty string.  Repeated rows count as documents of their own.
    """
    tokenizer_path, pieces_path = tokenizer_path or default_tokenizer(), pieces_path or default_pieces()
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = fast_encoding(tokenizer_path)
        model, names = _piece_model(pieces_path)
        sizes_a = np.array([len(coder.decode_single_token_bytes(i)) for i in range(coder.n_vocab)])
        sizes_b = np.array([len(x) for x in names])
        run, slot, held, n_held = TaskContext.get().partitionId() << 32, 0, [], 0

        def written() -> Iterator[pa.RecordBatch]:
            for bucket, pairs, records in sorted_runs(np.concatenate(held)):
                yield _batch(pa.nulls(1, ids.type), {"run": [run], "bucket": [bucket], "pairs": [pairs], "records": [records]})

        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text").to_pylist()
            low = 0
            while low < len(texts):
                high, size = low, 0
                while high < len(texts) and size < TEXT_BYTES:
                    size += len(texts[high])
                    high += 1
                found, first, second = [], [], []
                for i in range(low, high):
                    if texts[i]:
                        b = model.encode(texts[i], num_threads=1)
                        if b"".join([names[x] for x in b]) == b" " + texts[i].encode():
                            found.append(i - low)
                            first.append(encode_plain(coder, " " + texts[i]))
                            second.append(np.array(b, np.int64))
                out = {name: np.zeros(high - low, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
                digests = [""] * (high - low)
                if found:
                    linked = align(first, second, sizes_a, sizes_b)
                    out["n_a"][found], out["n_b"][found] = [len(x) for x in first], [len(x) for x in second]
                    out["n_groups"][found], out["n_links"][found] = linked["groups"], linked["links"]
                    for i, digest in zip(found, linked["sha256"]):
                        digests[i] = digest
                    a, b = linked["a"], linked["b"]
                    radix = ((a & (BUCKETS - 1)) << HIGH_BITS) | (a >> RADIX_BITS)
                    slots = np.repeat(slot + np.array(found), linked["links"])
                    held.append((((radix << SECOND_BITS) | b) << SLOT_BITS) | slots)
                    n_held += len(a)
                yield _batch(
                    ids.slice(low, high - low),
                    {"run": np.full(high - low, run), "slot": np.arange(slot, slot + high - low), **out, "groups_sha256": digests},
                )
                slot += high - low
                low = high
                if n_held >= RUN_LINKS:
                    yield from written()
                    run, slot, held, n_held = run + 1, 0, [], 0
        if held:
            yield from written()

    types = {
        "run": pa.int64(), "slot": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
        "groups_sha256": pa.string(), "bucket": pa.int32(), "pairs": pa.binary(), "records": pa.binary(),
    }

    def _batch(ids: pa.Array, values: dict) -> pa.RecordBatch:
        columns = [pa.array(values[n], t) if n in values else pa.nulls(len(ids), t) for n, t in types.items()]
        return pa.RecordBatch.from_arrays([ids, *columns], names=["id", *types])

    table = stored(
        rows.mapInArrow(
            tokenise,
            f"id {id_type}, run bigint, slot bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
            "groups_sha256 string, bucket int, pairs binary, records binary",
        ),
        "token-runs",
    )
    runs = table.where("bucket IS NOT NULL").select("bucket", "run", "pairs", "records")
    n_runs = runs.agg(F.count_distinct("run")).first()[0]
    # Each slice of a bucket's runs gets the bucket's counts, so no task has all of its runs.
    slices = max(1, math.ceil(n_runs / FAN_IN))
    counts = _counted(runs, n_runs).select(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(-1).cast("long").alias("run"), "pairs",
        F.lit(None).cast("binary").alias("records"),
    )
    dealt = runs.select("bucket", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int").alias("slice"), "run", "pairs", "records")
    shares = _shares(counts.unionByName(dealt).repartition("bucket", "slice").sortWithinPartitions("bucket", "slice", "run"))
    return _with_shares(table.where("bucket IS NULL").drop("bucket", "pairs", "records"), shares, id_type).withColumnRenamed("id", doc_id)


def _with_shares(docs: DataFrame, shares: DataFrame, id_type: str) -> DataFrame:
    """Add up the shares of each run's documents and put them beside the documents."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros((2, 0), np.int64)
        for batch in batches:
            runs, slots = batch.column("run").to_numpy(), batch.column("slot").to_numpy()
            found = np.zeros((2, len(runs)), np.int64)
            starts = np.flatnonzero(np.diff(runs, prepend=-1))
            for low, high in zip(starts, [*starts[1:], len(runs)]):
                if runs[low] != current:
                    current, sums = runs[low], np.zeros((2, 0), np.int64)
                while low < high and slots[low] == -1:
                    more = np.frombuffer(zstandard.decompress(batch.column("shares")[low].as_py()), "<i8").reshape(2, -1)
                    wider, other = (sums, more) if sums.shape[1] >= more.shape[1] else (more.copy(), sums)
                    wider[:, : other.shape[1]] += other
                    sums, low = wider, low + 1
                inside = np.flatnonzero(slots[low:high] < sums.shape[1])
                found[:, low + inside] = sums[:, slots[low + inside]]
            kept = pa.array(slots >= 0)
            columns = [batch.column(n) for n in ("id", "n_a", "n_b", "n_groups", "n_links")]
            columns += [pa.array(found[0]), pa.array(found[1]), batch.column("groups_sha256")]
            names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(kept)

    rows = docs.unionByName(shares.withColumn("slot", F.lit(-1).cast("long")), allowMissingColumns=True)
    return rows.repartition("run").sortWithinPartitions("run", "slot").mapInArrow(
        add,
        f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
    )

"""Near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its runs of five words, each weighing its count times
an inverse document frequency.  Improved consistent weighted sampling draws the same run
from two such sets with a probability equal to their weighted Jaccard similarity.  The
draws are banded; documents that agree in a band are compared by their real similarity.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.llm.components import connected_components
from rollstream.llm.frames import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: 16 bands of 4 draws: a pair of similarity 0.8 meets in one with probability 0.9998.
BANDS = 16
ROWS = 4

#: Buckets of up to this many texts are compared pair by pair.
SMALL_BUCKET = 32

#: Texts of a large bucket that one task compares with as many others.
BLOCK = 512

#: Cells per row of the sketch of document frequencies.  Runs that are rarer than
#: about one in CELLS share a frequency, so its size doesn't grow with the corpus.
CELLS = 1 << 16

#: How much more a run weighs that one document has than a run that all have.  It is
#: small, so that a text's edits don't outweigh what thousands of copies share.
IDF_SPREAD = 0.25

#: Runs that are drawn from at a time, so that the numbers stay in the processor's cache.
SEGMENT = 8192

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=1)
def _in_words() -> np.ndarray:
    """Whether each code point is a letter or a digit."""
    return np.array([unicodedata.category(chr(c))[0] in "LN" for c in range(0x110000)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd number modulo 2^64, and their inverses."""
    of = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, dtype=np.uint64)))
    return of(_MIX), of(np.uint64(pow(int(_MIX), -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """32-bit hashes of a text's words, without regard to case and punctuation; of its
    pieces between white space if it has no words.

    A word's hash is a polynomial of its code points.  All are summed with powers that
    run through the text, and each sum is divided by the power at its word's start.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    inside = _in_words()[codes]
    if not inside.any():
        inside = np.array([not c.isspace() for c in text.lower()], dtype=bool)
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])) if len(codes) else []
    if not len(starts):
        return np.empty(0, dtype=np.uint32)
    powers, inverses = _powers(1 << max(12, len(codes).bit_length()))
    hashed = np.add.reduceat(codes * inside * powers[: len(codes)], starts) * inverses[starts]
    hashed ^= hashed >> np.uint64(32)
    return (hashed * _MIX_2 >> np.uint64(32)).astype(np.uint32)


def _shingles(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of all texts: 52-bit ids, counts, and where each text starts.

    A text of fewer than five words has one run.  At most 4,096 texts at a time.
    """
    k = SHINGLE_WORDS
    padded = [t if len(t) >= k else np.pad(t, (0, k - len(t))) for t in texts]
    words = np.concatenate(padded).astype(np.uint64)
    lengths = np.array([len(t) for t in padded])
    runs = words[: len(words) - k + 1].copy()
    for j in range(1, k):
        runs = runs * _MIX + words[j : len(words) - k + 1 + j]
    runs ^= runs >> np.uint64(31)
    runs *= _MIX_2
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = (within <= np.repeat(lengths, lengths) - k)[: len(runs)]
    keys = np.sort((owner[: len(runs)][whole] << np.uint64(52)) | (runs[whole] >> np.uint64(12)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    starts = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), counts, starts


def _cells(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64(CELLS - 1)
    return (ids & low).astype(np.int64), ((ids >> np.uint64(20)) & low).astype(np.int64) + CELLS


def _some(texts: list[np.ndarray], most: int = 20_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` words together."""
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most or i + 1 - low == 4096:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Count-min sketch, with two rows, of the share of texts (column ``text``) that hold a run."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(2 * CELLS + 1, dtype=np.int64)  # the last one counts texts
        for batch in batches:
            texts = [word_hashes(t) for t in batch["text"]]
            for low, high in _some(texts, 200_000):
                ids, _, _ = _shingles(texts[low:high])
                for at in _cells(ids):
                    cells += np.bincount(at, minlength=len(cells))
            cells[-1] += len(texts)
        full = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": full, "n": cells[full]})

    rows = texts.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(2 * CELLS + 1)
    cells[rows["cell"].to_numpy(dtype=int)] = rows["n"].to_numpy()
    return cells


def run_weights(cells: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count times inverse document frequency, the latter from 1 to 1 + IDF_SPREAD."""
    texts = max(cells[-1], 2.0)
    one, two = _cells(ids)
    seen = np.clip(np.minimum(cells[one], cells[two]), 1, texts)
    return counts * (1 + IDF_SPREAD * np.log(texts / seen) / math.log(texts))


@lru_cache(maxsize=1)
def _gamma_values() -> tuple[np.ndarray, np.ndarray]:
    """Values of Gamma(2, 1) at 65,536 even steps of its distribution, and their logarithms."""
    x = np.concatenate((np.linspace(0, 1, 100_000), np.linspace(1, 30, 100_000)[1:]))
    values = np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x)
    return values.astype(np.float32), np.log(values).astype(np.float32)


def weighted_draws(ids: np.ndarray, weights: np.ndarray, starts: np.ndarray, draws: int) -> np.ndarray:
    """One 32-bit draw per row and text: ``draws`` x number of texts.

    For each draw a run has r and c from Gamma(2, 1) and b from U(0, 1), all from a hash
    of its id; with t = floor(ln w / r + b) the run of least c / exp(r (t - b + 1)) is
    drawn, together with its t.
    """
    log_w = np.log(weights).astype(np.float32)
    out = np.full((draws, len(starts)), np.iinfo(np.uint64).max, dtype=np.uint64)
    seeds = np.arange(1, draws + 1, dtype=np.uint64) * _MIX_2 * _MIX
    gamma, log_gamma = _gamma_values()
    places = np.arange(SEGMENT, dtype=np.uint64)
    for low in range(0, len(ids), SEGMENT):
        part, log_part = ids[low : low + SEGMENT], log_w[low : low + SEGMENT]
        first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, low + len(part))
        cuts = np.maximum(starts[first:last] - low, 0)
        mixed = part * _MIX
        for d in range(draws):
            x = mixed + seeds[d]
            x ^= x >> np.uint64(32)
            x *= _MIX_2
            x ^= x >> np.uint64(29)
            parts = x.view(np.uint16)
            r = gamma.take(parts[::4], mode="wrap")
            b = parts[2::4].astype(np.float32) * np.float32(1 / 65536)
            t = np.floor(log_part / r + b)
            rank = log_gamma.take(parts[1::4], mode="wrap") - r * (t - b + np.float32(1))
            bits = rank.view(np.int32)
            bits = (bits ^ ((bits >> 31) | np.int32(-(1 << 31)))).view(np.uint32)  # in the order of the numbers
            least = np.minimum.reduceat((bits.astype(np.uint64) << np.uint64(32)) | places[: len(part)], cuts)
            at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            drawn = (part[at] * _MIX_2 + t[at].astype(np.int64).view(np.uint64) * _MIX) >> np.uint64(32)
            least = (least >> np.uint64(32) << np.uint64(32)) | drawn
            np.minimum(out[d, first:last], least, out=out[d, first:last])
    return out & np.uint64(0xFFFFFFFF)


def band_keys(texts: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band."""
    found = []
    for low, high in _some(texts):
        ids, counts, starts = _shingles(texts[low:high])
        draws = weighted_draws(ids, run_weights(cells, ids, counts), starts, BANDS * ROWS)
        keys = np.zeros((BANDS, high - low), dtype=np.uint64)
        for row in range(ROWS):
            keys = (keys ^ draws[row::ROWS]) * _MIX
            keys ^= keys >> np.uint64(32)
        found.append(keys.T)
    return np.concatenate(found).view(np.int64)


def weighted_jaccard(a: list[np.ndarray], b: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
    """Similarity of the weighted runs of each text of ``a`` to its partner in ``b``."""
    out = np.empty(len(a))
    for i, pair in enumerate(zip(a, b)):
        ids, counts, starts = _shingles(list(pair))
        weights = run_weights(cells, ids, counts)
        cut = starts[1]
        _, left, right = np.intersect1d(ids[:cut], ids[cut:], assume_unique=True, return_indices=True)
        both = np.minimum(weights[:cut][left], weights[cut:][right]).sum()
        out[i] = both / (weights.sum() - both)
    return out


def _similar(pairs: DataFrame, words: DataFrame, cells) -> DataFrame:
    """``a, b, similarity`` of pairs of texts."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            of_a, of_b = ([np.frombuffer(w, dtype=np.uint32) for w in rows[side]] for side in ("of_a", "of_b"))
            yield rows[["a", "b"]].assign(similarity=weighted_jaccard(of_a, of_b, cells.value))

    sides = pairs.join(words.select(F.col("node").alias("a"), F.col("words").alias("of_a")), "a").join(
        words.select(F.col("node").alias("b"), F.col("words").alias("of_b")), "b"
    )
    return sides.select("a", "b", "of_a", "of_b").mapInPandas(compare, "a binary, b binary, similarity double")


def _words(texts: DataFrame) -> DataFrame:
    """``node, words`` of each different text, the word hashes as one binary."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["node"]].assign(words=[word_hashes(t).tobytes() for t in rows["text"]])

    return texts.select("node", "text").mapInPandas(hashed, "node binary, words binary").dropDuplicates(["node"])


def _joined(texts: list[np.ndarray], cells: np.ndarray, similarity: float) -> np.ndarray:
    """For each text the place of the first one that similar pairs connect it with.

    All pairs are compared.  A run that stands n times in a text counts as n runs, so what
    two texts share is the weight of the runs both have.  Rare runs add to their few pairs one by
    one, the others to all pairs by a product of matrices.
    """
    n = len(texts)
    keys, owners, weights = [], [], []
    for low in range(0, n, 4096):
        ids, counts, starts = _shingles(texts[low : low + 4096])
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys.append(np.repeat(ids, counts) ^ (nth.astype(np.uint64) * _MIX))
        owners.append(np.repeat(np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids)))), counts) + low)
        weights.append(np.repeat(run_weights(cells, ids, np.ones(len(ids))), counts))
    key, owner, weight = (np.concatenate(x) for x in (keys, owners, weights))
    total = np.bincount(owner, weight, n)
    order = np.argsort(key, kind="stable")
    key, owner, weight = key[order], owner[order], weight[order]
    first = np.append(True, key[1:] != key[:-1])
    column = np.cumsum(first) - 1
    held = np.bincount(column)[column]
    shared = np.zeros((n, n))
    rare = (held > 1) & (held <= SMALL_BUCKET)
    c, o, w = column[rare], owner[rare], weight[rare]
    for step in range(1, SMALL_BUCKET):
        same = np.flatnonzero(c[step:] == c[:-step])
        if not len(same):
            break
        np.add.at(shared, (o[same], o[same + step]), w[same])
    shared += shared.T
    common = held > SMALL_BUCKET
    c, o, w = np.unique(column[common], return_inverse=True)[1], owner[common], weight[common]
    for low in range(0, int(c.max(initial=-1)) + 1, 4096):
        at, to = np.searchsorted(c, (low, low + 4096))
        part = np.zeros((n, c[to - 1] + 1 - low))
        part[o[at:to], c[at:to] - low] = np.sqrt(w[at:to])
        shared += part @ part.T
    near = shared >= (similarity - 1e-12) * (total[:, None] + total - shared)
    joined = np.full(n, -1)
    for i in range(n):
        reached = np.array([i]) if joined[i] < 0 else np.empty(0, dtype=int)
        while len(reached):
            joined[reached] = i
            reached = np.flatnonzero(near[reached].any(axis=0) & (joined < 0))
    return joined


def _links_within(rows: DataFrame, words: DataFrame, cells, similarity: float) -> DataFrame:
    """Pairs ``a, b`` that connect the texts of each ``bucket`` as all its similar pairs do.

    A bucket is dealt into blocks, and every two blocks are compared in a task of their own.
    """
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.select("bucket", "node", "own", other.alias("other")).select(
        "bucket", "node", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")
    )

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        joined = _joined([np.frombuffer(w, dtype=np.uint32) for w in group["words"]], cells.value, similarity)
        found = pd.DataFrame({"a": group["node"].to_numpy()[joined], "b": group["node"].to_numpy()})
        return found[joined != np.arange(len(joined))]

    return met.join(words, "node").groupBy("bucket", "p", "q").applyInPandas(connect, "a binary, b binary")


def _links(keys: DataFrame, texts: DataFrame, cells, similarity: float) -> DataFrame | None:
    """Pairs ``a, b`` that connect all texts as the similar pairs of every bucket do.

    In a large bucket every text is first compared with one hub.  One minus the similarity is
    a metric, so a text that is near the hub can be near another one that isn't only if their
    distances from the hub differ by no more than two near texts may be apart.  The texts that
    can still have such a link, and all that aren't near the hub, are compared with each other.
    """
    rows = keys.select("node", F.posexplode("keys").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = stored(rows.join(sizes, "bucket"), "buckets")
    if rows.isEmpty():
        return None
    met = texts.join(rows.select("node").distinct(), "node", "left_semi")
    words = stored(_words(met), "bucket-texts")
    small, large = rows.where(F.col("n") <= SMALL_BUCKET), rows.where(F.col("n") > SMALL_BUCKET)
    few = small.select("bucket", F.col("node").alias("a")).join(small.select("bucket", F.col("node").alias("b")), "bucket").where("a < b")
    # The hub is the text with most company in all bands: the likely original.
    company = large.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = large.join(company, "node").groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    spokes = stored(
        large.join(hubs, "bucket").where("node <> hub").select("bucket", "node", F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")), "spokes"
    )
    compared = stored(_similar(few.select("a", "b").unionByName(spokes.select("a", "b")).distinct(), words, cells), "similarities")
    links = compared.where(F.col("similarity") >= similarity).select("a", "b")

    judged = stored(spokes.join(compared, ["a", "b"]).select("bucket", "node", "similarity"), "judged")
    # The far text that is nearest to the hub bounds which near ones can have a link to a far one.
    bounds = judged.where(F.col("similarity") < similarity).groupBy("bucket").agg(F.max("similarity").alias("nearest"))
    reach = F.col("nearest") + (1 - similarity) + 1e-9
    left = judged.join(bounds, "bucket").where((F.col("similarity") < similarity) | (F.col("similarity") <= reach))
    return links.unionByName(_links_within(stored(left.select("bucket", "node"), "left"), words, cells, similarity))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: ``node`` (MD5 of its text), ``doc_id``, ``group_id`` (the
    smallest id among its near duplicates and itself), ``group_node`` (that document's
    text) and ``group_size``.

    Groups are the connected components of pairs with a weighted Jaccard similarity of
    at least ``similarity``.  Equal texts are one node from the start.  A NULL text
    counts as empty, and empty texts are copies of each other.  Rows with NULL or repeated
    ids are grouped by their texts like any others; a group of NULL ids alone has NULL as
    its id.
    """
    full = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.unhex(F.md5(full.cast("binary"))).alias("node"), full.alias("text"))
    cells = docs.sparkSession.sparkContext.broadcast(document_frequencies(rows))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t) for t in batch["text"]]
            keys = band_keys(words, cells.value) if words else []
            yield pd.DataFrame({"doc": batch["doc"], "node": batch["node"], "keys": [k if len(w) else None for k, w in zip(keys, words)]})

    id_type = rows.schema["doc"].dataType.simpleString()
    signed = stored(rows.mapInPandas(sign, f"doc {id_type}, node binary, keys array<long>"), "signatures")
    nodes = signed.where("keys IS NOT NULL").groupBy("node").agg(F.first("keys").alias("keys"))
    links = _links(nodes, rows.select("node", "text"), cells, similarity)
    if links is None:
        grouped = signed.select("doc", "node", F.col("node").alias("component"))
    else:
        known = stored(connected_components(links), "components")
        grouped = signed.select("doc", "node").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "node")).alias("first"), F.count("*").alias("group_size"))
    return grouped.join(groups, "component").select(
        "node", F.col("doc").alias(doc_id), F.col("first.doc").alias("group_id"), F.col("first.node").alias("group_node"), "group_size"
    )


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of ``near_duplicates``: that of the
    smallest id.  Repeated rows (equal id and text) count as one."""
    groups = near_duplicates(docs, doc_id, text, similarity)
    first = groups.select(F.col("group_node").alias("kept_node"), F.col("group_id").alias("kept_id")).distinct()
    node = F.unhex(F.md5(F.coalesce(docs[f"`{text}`"], F.lit("")).cast("binary")))
    kept = docs.select("*", node.alias("kept_node")).join(first, ["kept_node"]).where(F.col(f"`{doc_id}`").eqNullSafe(F.col("kept_id")))
    return kept.dropDuplicates(["kept_node", "kept_id"]).select(*[f"`{c}`" for c in docs.columns])

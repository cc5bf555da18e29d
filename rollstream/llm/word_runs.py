"""Stretches of words that repeat periodically, and texts without the repetition.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart
are the same) that holds the period at least twice and can't be made longer on either
side.  Runs are found with a suffix automaton.  Each prefix of the text, in order, makes
a link-cut access from its state to the root of the suffix links, which gives all states
on the way the prefix's end as their last occurrence.  Parts of that way which held an
older end show a suffix that occurs twice.  If the two ends are no further apart than
the suffix is long, the copies touch or overlap: a square, which is then extended to a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run that counts, in words.
LEAST_WORDS = 12

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: the suffix link and the length of the longest
    string of each state, and the state of each prefix."""
    moves: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at != -1:
            target = moves[at][word]
            if length[at] + 1 != length[target]:
                copy = len(moves)
                moves.append(moves[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                while at != -1 and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
        prefixes.append(new)
    return link, length, prefixes


def _recurring(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """For each position, the suffixes that ended before: ``(end, earlier end, length)``.

    ``length`` is that of the longest suffix whose last earlier end this is.  The paths of
    equal last end are kept in splay trees ordered by depth, whose root holds the end.
    """
    link, length, prefixes = _automaton(words)
    up, low, deep = link, [-1] * len(link), [-1] * len(link)
    ended = [-1] * len(link)

    def rotate(x: int, p: int) -> None:
        g = up[p]
        if g != -1:
            if low[g] == p:
                low[g] = x
            elif deep[g] == p:
                deep[g] = x
        if low[p] == x:
            child = low[p] = deep[x]
            deep[x] = p
        else:
            child = deep[p] = low[x]
            low[x] = p
        if child != -1:
            up[child] = p
        up[p], up[x] = x, g
        ended[x] = ended[p]

    for i, state in enumerate(prefixes):
        below, x = -1, state
        while x != -1:
            p = up[x]
            while p != -1 and (low[p] == x or deep[p] == x):
                g = up[p]
                if g != -1 and (low[g] == p or deep[g] == p):
                    if (low[g] == p) == (low[p] == x):
                        rotate(p, g)
                    else:
                        rotate(x, p)
                        p = g
                rotate(x, p)
                p = up[x]
            end, rest = ended[x], deep[x]
            if end != -1:
                yield i, end, length[x]
            if rest != -1:
                ended[rest] = end
            deep[x] = below
            below, x = x, p
        ended[below] = i


def _repeating_parts(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The parts of a text that can hold runs of at least ``least`` words.

    Half of such a run, or more, occurs again one period further.  So each of its words lies
    in a group of ``least / 2`` words that the text holds twice.  The groups are compared by hash;
    equal hashes of different groups only make the parts longer.
    """
    size = (least + 1) // 2
    if len(words) < least:
        return []
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    groups = len(words) - size + 1
    hashes = np.zeros(groups, np.uint64)
    for j in range(size):
        hashes = hashes * np.uint64(0x100000001B3) + mixed[j : j + groups]
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1])
    if not len(same):
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[same], order[same + 1])
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    inside = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    return [(a, b) for a, b in zip(inside[::2].tolist(), inside[1::2].tolist()) if b - a >= least]


def word_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``least`` words, by start and period.

    ``words`` holds a number per word, the same for equal words.
    """
    runs = []
    for offset, stop in _repeating_parts(words, least):
        part = words[offset:stop].tolist()
        known: dict[int, int] = {}  # by period, where the last run ends
        for i, end, length in _recurring(part):
            period = i - end
            if period > length or known.get(period, -1) > i:
                continue
            after = i + 1
            while after < len(part) and part[after] == part[after - period]:
                after += 1
            known[period] = after
            start = end - length + 1
            if after - start >= least:
                runs.append((offset + start, after - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every whole text: ``doc_id, n_words, runs, collapsed``.

    Words are what white space of ASCII separates; they are numbered from 0 and compared
    exactly.  ``runs`` holds start, length and period of each run of at least ``least`` words, by
    start and period.  ``collapsed`` is the text with one period of each run kept: a word goes
    if any run holds it after that run's first period; the others are joined by one space.

    A NULL or empty text has no words, no runs and an empty ``collapsed``.  There is one row per
    input row, repeated ones and those without id included.  Memory grows with the longest stretch
    of one text that repeats, by about half a kilobyte a word.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, collapsed = [], [], []
            for value in batch.column("text"):
                words = value.as_py().split()
                numbers: dict[bytes, int] = {}
                runs = word_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(found, run_type), pa.array(collapsed, pa.binary())],
                names=["id", "n_words", "runs", "collapsed"],
            )

    found = rows.mapInArrow(search, f"id {id_type}, n_words bigint, runs {RUNS}, collapsed binary")
    return found.select(F.col("id").alias(doc_id), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))

"""URL filters: which of many nested rules for hosts and paths fits each address.

The labels of a host in reverse, each with a slash behind it, make a key that starts the keys
of all its subdomains: ``com/example/`` stands before ``com/example/www/``.  So the hosts of a
rule are an interval of the sorted keys.  Addresses and rules are dealt to blocks of that
order, rules to all blocks that their interval meets, and sorted by key.  A sweep over each
block keeps the rules of the hosts around the present address on a stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sampled keys per block, from which the borders of the blocks are taken, and the length
#: to which they are cut: a border may be any text.
SAMPLES_PER_BLOCK = 50
BORDER_CHARS = 200

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(host: Column) -> Column:
    """``host`` with the letters A to Z in lower case, and no others."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower())


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` from the last to the first, each followed by a slash."""
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))).otherwise("")


class HostRules:
    """The rules of one host by path, to find the longest path that starts another one."""

    def __init__(self, key: str):
        self.key = key
        self.paths: list[str] = []
        self.rules: list[tuple[int, str, str]] = []
        self.outer: list[int] = []

    def add(self, path: str, rule: tuple[int, str, str]) -> None:
        """Add a rule; paths come in order.  The first rule of a path counts."""
        if self.paths and self.paths[-1] == path:
            return
        outer = len(self.paths) - 1
        while outer >= 0 and not path.startswith(self.paths[outer]):
            outer = self.outer[outer]
        self.paths.append(path)
        self.rules.append(rule)
        self.outer.append(outer)

    def find(self, path: str) -> tuple[int, str, str] | None:
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.outer[at]
        return self.rules[at] if at >= 0 else None


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each address of sorted blocks the longest of the rules that fit it."""
    block, stack = None, []
    for batch in batches:
        names, verdicts, addresses = [], [], []
        columns = [batch.column(n).to_pylist() for n in ("block", "key", "path", "rule", "verdict")]
        for number, key, path, rule, verdict in zip(*columns):
            if number != block:
                block, stack = number, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            addresses.append(rule is None)
            if rule is not None:
                if not stack or stack[-1].key != key:
                    stack.append(HostRules(key))
                stack[-1].add(path, (len(rule), rule, verdict))
            else:
                fitting = [found for host in stack if (found := host.find(path))]
                # Of equally long rules the one of the longer host, which is further up.
                best = max(reversed(fitting), key=lambda r: r[0], default=(0, None, None))
                names.append(best[1])
                verdicts.append(best[2])
        row = batch.column("row").filter(pa.array(addresses, pa.bool_()))
        yield pa.RecordBatch.from_arrays([row, pa.array(names, pa.string()), pa.array(verdicts, pa.string())], names=["row", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each address, the ``rule`` that fits and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, all text.  A rule fits its host
    and all subdomains if the address's path starts with the rule's.  Of several, the one of most
    characters (host and path) counts, then that of the longer host; of rules for the same host and
    path, that of the smallest verdict.  An address that no rule fits has the rule NULL and the verdict
    ``default``: a list of blocked addresses lets all others through.

    An address that is NULL or has no ``://`` has an empty host and path, which no rule fits.  Rules with a
    NULL or an empty host are left out; a NULL path is empty.  Repeated rows stay, and columns of ``pages``
    named like the new ones give way to them.  A task holds the rules of one host and the hosts above it.
    """
    row = F.struct(*[pages[f"`{c}`"] for c in pages.columns])
    found = pages.select(row.alias("row"), url_host(pages[f"`{url}`"]).alias("host"), url_path(pages[f"`{url}`"]).alias("path"))
    found = found.select(F.struct("row", "host", "path").alias("row"), host_key(F.col("host")).alias("key"), "path")
    named = rules.where("host IS NOT NULL AND host != ''").select(
        host_key(_lower(F.col("host"))).alias("key"), F.coalesce("path", F.lit("")).alias("path"),
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )

    blocks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, blocks * SAMPLES_PER_BLOCK / max(1, pages.count()))
    sample = sorted(r[0] for r in found.where(F.rand(1) < share).select(F.substring("key", 1, BORDER_CHARS)).collect())
    borders = np.array(sample[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK], object)

    @F.pandas_udf("int")
    def borders_below(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, key.to_numpy(object), "left"))

    @F.pandas_udf("int")
    def borders_upto(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, key.to_numpy(object), "right"))

    # A host with many addresses is the border of several blocks, which share them.
    dealt = found.withColumn("low", borders_below("key")).withColumn("high", borders_upto("key"))
    dealt = dealt.withColumn("block", (F.col("low") + F.floor(F.rand(2) * (F.col("high") - F.col("low") + 1))).cast("int"))
    # "0" follows the slash, so it ends the interval of all keys that start with this one.
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("0"))
    spread = named.withColumn("low", borders_below("key")).withColumn("high", borders_upto(after))
    spread = spread.withColumn("block", F.explode(F.sequence("low", "high")))

    rows = dealt.drop("low", "high").unionByName(spread.drop("low", "high"), allowMissingColumns=True)
    ordered = rows.repartitionByRange(blocks, "block").sortWithinPartitions("block", "key", F.col("rule").isNull(), "path", "verdict")
    row_type = rows.schema["row"].dataType.simpleString()
    judged = ordered.mapInArrow(_sweep, f"row {row_type}, rule string, verdict string")
    new = {"host": F.col("row.host"), "path": F.col("row.path"), "rule": F.col("rule"), "verdict": F.coalesce("verdict", F.lit(default))}
    kept = [F.col(f"row.row.`{c}`") for c in pages.columns if c.lower() not in new]
    return judged.select(*kept, *[value.alias(name) for name, value in new.items()])

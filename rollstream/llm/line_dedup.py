"""Removal of boilerplate lines that many sites repeat."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstream.llm.frames import let, stored

#: Size of the sketches (2^12 registers) and their relative standard error.
SKETCH_LG = 12
SKETCH_ERROR = 1.04 / math.sqrt(2**SKETCH_LG)

#: Documents with no more than this share of words of their own are copies of others.
OWN_SHARE = 0.2


def _plain(line: Column) -> Column:
    """A line with its white space as single spaces and none at its ends."""
    return F.trim(F.regexp_replace(line, r"\s+", " "))


def _line_key(plain: Column) -> Column:
    """Hash of a line from :func:`_plain`; NULL if blank."""
    return F.when(plain != "", F.xxhash64(plain))


def _words(plain: Column) -> Column:
    return F.length(plain) - F.length(F.translate(plain, " ", "")) + 1


def _occurrences(docs: DataFrame, doc_id: str, text: str, site: str, min_words: int) -> DataFrame:
    """One row per line that isn't blank: ``id`` of the document, ``doc`` (hash of its lines), ``at``,
    ``line``, ``words``, ``judged`` (whether it is long enough) and ``site``.

    The texts are split here alone; the narrow rows are stored for the steps that use them.
    """
    plain = F.transform(F.split(F.col(f"`{text}`"), "\n"), _plain)
    keyed = F.transform(plain, lambda x: F.struct(_line_key(x).alias("line"), _words(x).alias("words")))
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{site}`").cast("string"), F.lit("")).alias("site"), keyed.alias("lines"))
    narrow = (
        rows.select("id", "site", F.xxhash64("lines").alias("doc"), F.posexplode("lines").alias("at", "of"))
        .where("of.line IS NOT NULL")
        .select("id", "doc", "at", "of.line", "of.words", (F.col("of.words") >= min_words).alias("judged"), "site")
    )
    return stored(narrow, "lines")


def _lines_with_many(rows: DataFrame, values: str, least: int) -> DataFrame:
    """The ``line``s that have at least ``least`` different ``values``.

    The numbers come from HyperLogLog sketches, which merge in the map-side aggregation;
    lines whose estimate is within four standard errors of the bound are counted exactly.
    """
    spread = rows.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(values, SKETCH_LG)).alias("n"))
    margin = max(1.0, 4 * SKETCH_ERROR * least)
    possible = spread.where(F.col("n") >= least - margin).withColumn("sure", F.col("n") > least + margin)
    near = possible.where(~F.col("sure")).select("line")
    exact = rows.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct(values).alias("n")).where(F.col("n") >= least)
    return possible.where("sure").select("line").unionByName(exact.select("line"))


def _boilerplate(seen: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``line``) of the lines of :func:`_occurrences` that stand on at least ``min_sites`` sites
    and there in at least ``min_sites`` different surroundings.

    The surroundings are the nearest lines before and after that aren't blank and don't
    stand on that many sites themselves, so all lines of a shared passage have the same.
    They tell boilerplate from the lines of a document that was copied to many sites.  As
    copies may differ in a few lines, only documents with more than ``OWN_SHARE`` of their
    words in lines of their own count.
    """
    wide = _lines_with_many(seen, "site", min_sites).select(F.col("line").alias("wide"))
    # Equal documents have equal surroundings, so one of them is enough.
    lines = seen.select("doc", "at", "line", "words", "judged").distinct().join(wide, F.col("line") == F.col("wide"), "left")
    own = F.when(F.col("wide").isNull(), F.col("line"))
    doc = Window.partitionBy("doc")
    nearest = lambda order: F.last(own, ignorenulls=True).over(doc.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    share = F.sum(F.when(F.col("wide").isNull(), F.col("words")).otherwise(0)).over(doc) / F.sum("words").over(doc)
    around = lines.select(
        "line", "judged", "wide", share.alias("share"), F.xxhash64(nearest(F.col("at").asc()), F.lit(0), nearest(F.col("at").desc())).alias("context")
    )
    found = around.where(F.col("wide").isNotNull() & F.col("judged") & (F.col("share") > OWN_SHARE))
    return _lines_with_many(stored(found.select("line", "context").distinct(), "surroundings"), "context", min_sites)


def remove_boilerplate_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = 10,
    min_words: int = 3,
) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``, and the number of
    lines taken out as ``removed_lines``.

    Every row stays, with its other columns; a text that was all boilerplate
    becomes empty.  A NULL text stays NULL and a NULL site counts as one site.
    Lines of fewer than ``min_words`` words are always kept.  Repeated rows and
    NULL ids are treated like any other row.  A column ``removed_lines`` of the
    input is replaced.
    """
    seen = _occurrences(docs, doc_id, text, site, min_words)
    # Which of these lines a document holds: a short list of hashes, so the texts
    # themselves are shuffled once at most.
    held = (
        seen.where("judged").join(_boilerplate(seen, min_sites), "line").groupBy(F.col("id").alias("held_by")).agg(F.collect_set("line").alias("held_lines"))
    )
    joined = docs.join(held, docs[f"`{doc_id}`"].eqNullSafe(held["held_by"]), "left")
    listed = held["held_lines"]

    def cleaned(lines: Column) -> Column:
        kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(listed, _line_key(_plain(x))), F.lit(False)))
        return let(kept, lambda rest: F.struct(F.array_join(rest, "\n").alias("text"), (F.size(lines) - F.size(rest)).alias("removed")))

    rest = F.when(listed.isNotNull(), let(F.split(docs[f"`{text}`"], "\n"), cleaned))
    names = [c for c in docs.columns if c.lower() != "removed_lines"]
    result = joined.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("row"), listed.isNull().alias("same"), rest.alias("rest"))
    columns = [F.col(f"row.`{c}`") if c.lower() != text.lower() else F.when(F.col("same"), F.col(f"row.`{c}`")).otherwise(F.col("rest.text")).alias(c) for c in names]
    return result.select(*columns, F.coalesce("rest.removed", F.lit(0)).alias("removed_lines"))

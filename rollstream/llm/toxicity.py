"""Toxicity of documents by gradient-boosted trees over dense features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.llm.frames import let, stored, words_of
from rollstream.llm.labelled import TRAINING_ROWS, ConstantModel, labelled_sample, positive, split_sample

#: Common insults, where the labelled rows are too few to show them.
INSULTS = ["clown", "disgusting", "dumb", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless"]

#: Words that address the reader.
SECOND_PERSON = ["you", "your", "yours", "du", "dich", "dir", "dein", "ihr", "tu", "toi", "vous", "votre", "tú", "usted", "vosotros"]

#: Words in the learned lexicon at most, and toxic training texts that must hold one.
LEXICON_WORDS = 400
LEAST_TEXTS = 4

FEATURES = ["lexicon_hits", "lexicon_density", "insult_density", "distinct_hits", "near_reader", "reader_density", "capitals", "shouting", "marks", "obfuscation", "length"]


def _forms(words: list[str]) -> list[str]:
    return sorted({form for w in words for form in (w, w.capitalize(), w.upper())})


def toxic_lexicon(texts: DataFrame) -> list[str]:
    """Words that mark the toxic among labelled ``texts`` (``text``, ``label``).

    A word counts once per text.  Its log-odds ratio between toxic and other texts, less
    two standard errors, must be above 1; the strongest ``LEXICON_WORDS`` stay.
    """
    seen = texts.select("label", F.explode(F.array_distinct(words_of(F.coalesce("text", F.lit(""))))).alias("word")).where("word <> ''")
    counts = seen.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")).where(F.col("bad") >= LEAST_TEXTS)
    totals = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    bad, good = (float(n or 0) + 1 for n in totals)
    a, b = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(a / (bad - F.col("bad"))) - F.log(b / (good - F.col("good")))
    surest = odds - 2 * F.sqrt(1 / a + 1 / b)
    rows = counts.select("word", surest.alias("weight")).where("weight > 1").orderBy(F.desc("weight"), "word").limit(LEXICON_WORDS)
    return [r["word"] for r in rows.collect()]


def with_features(docs: DataFrame, lexicon: list[str], text: str = "text") -> DataFrame:
    """``docs`` with the columns ``FEATURES``; rates are per word or per character."""
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    listed, insults, reader = _forms([*lexicon, *INSULTS]), _forms(INSULTS), _forms(SECOND_PERSON)
    is_bad = lambda w: w.isin(listed)

    def counted(words: Column) -> Column:
        hits = F.filter(words, is_bad)
        # Only a listed word looks for the reader, up to three words away.
        near = F.filter(words, lambda w, i: is_bad(w) & F.exists(F.slice(words, F.greatest(i - 2, F.lit(1)), F.lit(7)), lambda v: v.isin(reader)))
        return F.struct(
            F.size(words).alias("words"), F.size(hits).alias("hits"), F.size(F.array_distinct(hits)).alias("distinct"),
            F.size(F.filter(hits, lambda w: w.isin(insults))).alias("insults"), F.size(near).alias("near"),
            F.size(F.filter(words, lambda w: w.isin(reader))).alias("reader"),
        )

    counts = docs.withColumn("counts", let(words_of(t), counted))
    letters = F.greatest(F.length(t), F.lit(1))
    rate = lambda pattern: F.regexp_count(t, F.lit(pattern)) / letters
    words = F.col("counts.words")
    values = {
        "lexicon_hits": F.col("counts.hits"), "lexicon_density": F.col("counts.hits") / words, "insult_density": F.col("counts.insults") / words,
        "distinct_hits": F.col("counts.distinct"), "near_reader": F.col("counts.near") / words, "reader_density": F.col("counts.reader") / words,
        "capitals": rate(r"\p{Lu}"), "shouting": rate(r"\p{Lu}{3,}"), "marks": rate(r"[!?]"),
        "obfuscation": rate(r"\p{L}[0-9@$*!]+\p{L}"), "length": F.log1p(F.length(t)),
    }
    return counts.select("*", *[v.cast("double").alias(f) for f, v in values.items()]).drop("counts")


@dataclass
class ToxicityModel:
    lexicon: list[str]
    trees: Model
    calibration: Model

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` and ``toxicity``, the calibrated probability (0 to 1) that a document
        is toxic.  Every row is scored; a NULL text counts as empty."""
        whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
        rows = with_features(whole, self.lexicon).select("row", *FEATURES)
        scored = self.calibration.transform(_raw(self.trees, rows))
        kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "toxicity"]
        # The steps of the calibration keep a trace of the trees' order.
        return scored.select(*kept, F.least(F.greatest(0.999 * F.col("prediction") + 0.001 * F.col("raw"), F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _raw(trees: Model, rows: DataFrame) -> DataFrame:
    return trees.transform(_assembled(rows)).withColumn("raw", positive()).drop("features", "prediction", "rawPrediction", "probability")


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel | ConstantModel:
    """Learn the lexicon, the trees and their isotonic calibration from up to ``rows``
    labelled documents, a quarter of which serves the calibration alone.

    Only ``text`` is an input.  If the sample has one label only, every document gets it as its
    score; without any labelled document the score is 0.
    """
    known = stored(labelled_sample(docs.select("doc_id", "text"), labels, label, rows=rows), "labelled")
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    parts = split_sample(known, apart)
    if not isinstance(parts, tuple):
        return ConstantModel("toxicity", parts or 0.0)
    lexicon = toxic_lexicon(parts[0])
    features = stored(with_features(known, lexicon).select("doc_id", "label", *FEATURES), "toxicity-features")
    train, calibrate = split_sample(features, apart)
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=11).fit(_assembled(train))
    calibration = IsotonicRegression(labelCol="label", featuresCol="raw").fit(_raw(trees, calibrate))
    return ToxicityModel(lexicon, trees, calibration)

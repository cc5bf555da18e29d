"""Chat training samples from the view of every participant of a dialogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How turns are written.  A turn ends with END; other speakers' names follow "user".
START, NAME, BODY, END = "<|im_start|>", " name=", "\n", "<|im_end|>\n"

#: Turn numbers per part; a longer dialogue gives several samples in a row.
PART_TURNS = 256


def _header(speaker: Column, view: Column, context: str) -> Column:
    role = (
        F.when(speaker == view, F.lit("assistant"))
        .when(speaker == context, F.lit(context))
        .otherwise(F.concat(F.lit("user" + NAME), speaker))
    )
    return F.concat(F.lit(START), role, F.lit(BODY))


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    context: str = "system",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render each dialogue once for every participant: ``conversation, part,
    perspective, sample, targets, n_turns, n_targets, carried``.

    In a sample the participant ``perspective`` speaks as the assistant and all others
    as named users; turns of ``context`` keep their role and have no view of their own.
    ``targets`` lists ``(start, length)``, in code points from 0, of the parts of
    ``sample`` to learn from: the assistant's texts, each with its end mark.

    Turns are in order of ``turn``, ties in order of speaker and text; repeated rows are
    repeated turns.  A dialogue has a part for every ``part_turns`` turn numbers in use, so
    one long dialogue is spread over tasks.  Everyone who speaks anywhere in it has a sample
    of every part.  Later parts begin with the context turns of earlier ones, which take the
    first ``carried`` code points and don't count as turns; without them a participant's
    samples, one after the other, are the whole dialogue.

    A NULL text counts as empty, a NULL speaker is called ``unknown``, a NULL turn
    number comes first, and rows without a conversation form one called NULL.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.floor(F.coalesce(F.col(f"`{turn}`"), F.lit(0)) / part_turns).cast("long").alias("part"),
        F.struct(
            F.col(f"`{turn}`").alias("turn"),
            F.coalesce(F.col(f"`{speaker}`").cast("string"), F.lit("unknown")).alias("speaker"),
            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    # What a part of a long dialogue needs from the others joins its turns as further rows.
    long = rows.groupBy("conversation").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    long = long.select(F.col("conversation").alias("long"))
    same = F.col("conversation").eqNullSafe(F.col("long"))
    to = rows.select("conversation", "part").distinct().join(long, same).select("long", F.col("part").alias("to"))
    guests = rows.select("conversation", F.col("said.speaker").alias("guest")).distinct().join(to, same)
    earlier = rows.where(F.col("said.speaker") == context).join(to, same & (F.col("part") < F.col("to")))
    gathered = rows.unionByName(
        guests.select("conversation", F.col("to").alias("part"), "guest"), allowMissingColumns=True
    ).unionByName(earlier.select("conversation", F.col("to").alias("part"), F.col("said").alias("earlier")), allowMissingColumns=True)
    parts = gathered.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list("said")).alias("said"),
        F.collect_set("guest").alias("guests"),
        F.sort_array(F.collect_list("earlier")).alias("earlier"),
    )
    speakers = F.array_distinct(F.concat(F.transform("said", lambda s: s["speaker"]), "guests"))
    around = len(START + context + BODY + END)
    views = parts.select(
        "conversation",
        "part",
        F.concat("earlier", "said").alias("said"),
        F.size("said").alias("n_turns"),
        F.aggregate("earlier", F.lit(0), lambda n, s: n + F.length(s["text"]) + around).alias("carried"),
        F.explode(F.array_remove(F.array_sort(speakers), context)).alias("perspective"),
    )

    view = F.col("perspective")
    heads = F.transform("said", lambda s: F.struct(_header(s["speaker"], view, context).alias("head"), s["text"].alias("text"), (s["speaker"] == view).alias("own")))
    rendered = views.select("conversation", "part", "perspective", "n_turns", "carried", heads.alias("said"))
    mark = len(END)
    # Walk over the turns with the position reached and the spans found so far.
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["head"])
        length = F.length(s["text"]) + mark
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("at"), F.when(s["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return rendered.select(
        F.col("conversation").alias(conversation),
        "part",
        "perspective",
        F.array_join(F.transform("said", lambda s: F.concat(s["head"], s["text"], F.lit(END))), "").alias("sample"),
        F.aggregate("said", empty, step)["spans"].alias("targets"),
        "n_turns",
        F.size(F.filter("said", lambda s: s["own"])).alias("n_targets"),
        "carried",
    )

"""Document fingerprints by winnowing.

The words of a text are hashed in runs of ``k``; from every window of ``window``
consecutive runs the smallest hash is selected, the rightmost of equal ones.  Two
texts that share ``k + window - 1`` words in a row therefore share a selected hash.

A short text has few runs of words, and one edit can change them all.  Runs of characters are
therefore selected from it in the same way, besides those of words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollstream.llm.frames import let, words_of

#: Words per hashed run and runs per window.
RUN_WORDS = 5
WINDOW = 4

#: Texts of fewer characters than this also have runs of characters, of the given length.
SHORT_TEXT = 500
RUN_CHARS = 5

#: A selected run is one number: its hash, then its position counted down from
#: here, so that the smallest number is the smallest hash and its rightmost place.
_LAST = 2**30 - 1

#: Added to the hash of a run of characters, so that it never equals one of words.
_CHARS = 2**32


def _run_hashes(units: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` units; one of the whole text if it is shorter."""
    of = lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - k, F.lit(0))),
        lambda i: F.hash(*[F.get(h, i + j) for j in range(k)]),
    )
    return let(F.transform(units, lambda u: F.hash(u)), of)


def _selected(units: Column, k: int, window: int, kind: int = 0) -> Column:
    """The smallest run of every window as numbers, ``kind`` being added to their hashes."""
    numbers = F.transform(
        _run_hashes(units, k),
        lambda h, i: F.shiftleft(h.cast("long") + 2**31 + kind, 30) + (F.lit(_LAST) - i),
    )
    smallest = lambda a: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a) - window + 1, F.lit(1))),
        lambda i: F.array_min(F.slice(a, i, window)),
    )
    return F.array_distinct(let(numbers, smallest))


def fingerprint(text: Column, k: int = RUN_WORDS, window: int = WINDOW) -> Column:
    """Selected runs of ``text`` as an array of numbers in order of position, those of words first.

    Punctuation and white space do not count, unless the text has nothing else.  A NULL text has the fingerprint of an empty one.  ``run_hash`` and
    ``run_position`` take a number apart.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(words_of(text), lambda w: w != "")
    words = let(words, lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(text)))
    characters = lambda w: F.when(
        F.length(text) < SHORT_TEXT, _selected(F.split(F.array_join(w, " "), ""), RUN_CHARS, window, _CHARS)
    ).otherwise(F.array().cast("array<bigint>"))
    return let(words, lambda w: F.concat(_selected(w, k, window), characters(w)))


def run_hash(number: Column) -> Column:
    return F.shiftright(number, 30)


def run_position(number: Column) -> Column:
    """Position of the run's first word, or of its first character among the words joined by spaces, from 0."""
    return F.lit(_LAST) - number.bitwiseAND(F.lit(_LAST))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``hash@position`` items, hashes in hexadecimal."""
    return F.array_join(
        F.transform(fingerprint, lambda x: F.concat(F.lower(F.hex(run_hash(x))), F.lit("@"), run_position(x))), " "
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the selected hashes of two fingerprints that both have, from 0 to 1."""
    hashes = lambda x: F.array_distinct(F.transform(x, run_hash))
    both = lambda x, y: let(
        F.size(F.array_intersect(x, y)).cast("double"), lambda n: n / (F.size(x) + F.size(y) - n)
    )
    return let(hashes(a), lambda x: let(hashes(b), lambda y: both(x, y)))

"""Import of old files: compressed day archives and concatenated JSON files.

Both formats need a sequential scan of each file, so each file is decoded
inside one task (``mapInPandas`` after spreading the files over tasks by
path); everything after the scan is ordinary Spark.

Compressed day archives (``archive_<dayStartMs>.lz4``) are a series of runs.
At a record boundary the 7 bytes ``LZ4BL0K`` start a run; otherwise a record
is a little-endian 16-bit length ``n`` and ``n`` bytes of one LZ4 block that
holds one event's text.  A block may copy from earlier records of its run, up
to 64 KiB back, so a run is decoded in order.  A record cut off by the end of
the file, or that does not decode, is rejected and reading resumes at the next
run marker.

Concatenated JSON files hold JSON values back to back, with or without white
space between them.  The file is split into complete values; from the first
point where no complete value follows, the rest of the file is rejected.
"""

from __future__ import annotations

import sys

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marker that starts a run of records in a compressed day archive.
RUN_MARKER = b"LZ4BL0K"

#: Largest distance an LZ4 match may reach back.
MAX_DISTANCE = 65535

PIECES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("offset", T.LongType()),
    ]
)


class BlockError(ValueError):
    pass


def lz4_block(src: bytes, history: bytearray) -> bytes:
    """Decode one LZ4 block whose matches may reach into ``history``.

    Returns the decoded bytes; ``history`` is not changed.
    """
    out = bytearray(history)
    start = len(out)
    i, n = 0, len(src)
    while i < n:
        token = src[i]
        i += 1
        lit = token >> 4
        if lit == 15:
            while True:
                if i >= n:
                    raise BlockError("literal length cut off")
                b = src[i]
                i += 1
                lit += b
                if b != 255:
                    break
        if i + lit > n:
            raise BlockError("literals cut off")
        out += src[i : i + lit]
        i += lit
        if i == n:
            break
        if i + 2 > n:
            raise BlockError("match offset cut off")
        off = src[i] | (src[i + 1] << 8)
        i += 2
        mlen = (token & 15) + 4
        if (token & 15) == 15:
            while True:
                if i >= n:
                    raise BlockError("match length cut off")
                b = src[i]
                i += 1
                mlen += b
                if b != 255:
                    break
        if off == 0 or off > len(out) or off > MAX_DISTANCE:
            raise BlockError("match offset out of range")
        pos = len(out) - off
        if off >= mlen:
            out += out[pos : pos + mlen]
        else:
            chunk = out[pos:]
            reps, rest = divmod(mlen, off)
            out += chunk * reps + chunk[:rest]
    return bytes(out[start:])


def scan_lz4_file(path: str, content: bytes) -> Iterator[tuple]:
    """Pieces of one compressed day archive: ``run`` markers, ``record``s and
    ``reject``s, as ``(path, kind, position, raw, reason, offset)``."""
    i, n, position = 0, len(content), 0
    history = bytearray()
    while i < n:
        if content[i : i + 7] == RUN_MARKER:
            yield (path, "run", None, None, None, i)
            history = bytearray()
            i += 7
            continue
        start = i
        reason = None
        if i + 2 > n:
            reason = "length cut off"
        else:
            size = content[i] | (content[i + 1] << 8)
            if i + 2 + size > n:
                reason = "record cut off"
            else:
                try:
                    text = lz4_block(content[i + 2 : i + 2 + size], history)
                except BlockError as e:
                    reason = str(e)
                else:
                    history += text
                    if len(history) > MAX_DISTANCE:
                        del history[: len(history) - MAX_DISTANCE]
                    yield (path, "record", position, text.decode("utf-8", "replace"), None, start)
                    position += 1
                    i += 2 + size
                    continue
        yield (path, "reject", position, None, reason, start)
        position += 1
        nxt = content.find(RUN_MARKER, start + 1)
        i = n if nxt < 0 else nxt


_STRING_END = re.compile(rb'["\\]')
_STRUCTURE = re.compile(rb'["{}\[\]]')
_SCALAR = re.compile(rb"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null")
_BLANK = b" \t\n\r"


def _reject_constant(text: str):
    raise ValueError(f"not JSON: {text}")


def _value_end(content: bytes, i: int) -> int | None:
    """End offset of the JSON value starting at ``i``, found by tracking
    strings and nesting only; None when the file ends first."""
    first = content[i : i + 1]
    if first not in (b"{", b"[", b'"'):
        m = _SCALAR.match(content, i)
        return m.end() if m else None
    depth = 0
    j = i
    while True:
        m = _STRUCTURE.search(content, j)
        if m is None:
            return None
        ch = m.group()
        j = m.end()
        if ch == b'"':
            while True:
                s = _STRING_END.search(content, j)
                if s is None:
                    return None
                if s.group() == b"\\":
                    j = s.end() + 1
                    continue
                j = s.end()
                break
            if depth == 0:
                return j
        elif ch in (b"{", b"["):
            depth += 1
        else:
            depth -= 1
            if depth == 0:
                return j


def scan_concatenated_file(path: str, content: bytes) -> Iterator[tuple]:
    """Pieces of one concatenated JSON file: ``record``s and at most one
    ``reject`` for the unreadable tail (with its byte offset)."""
    i, n, position = 0, len(content), 0
    while True:
        while i < n and content[i] in _BLANK:
            i += 1
        if i >= n:
            return
        end = _value_end(content, i)
        text = None
        if end is not None:
            text = content[i:end].decode("utf-8", "replace")
            try:
                json.loads(text, parse_constant=_reject_constant)
            except ValueError:
                text = None
        if text is None:
            yield (path, "reject", position, None, "no complete JSON value", i)
            return
        yield (path, "record", position, text, None, i)
        position += 1
        i = end


def _mapper(scan):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows.extend(scan(path, bytes(content)))
            yield pd.DataFrame(rows, columns=[f.name for f in PIECES_SCHEMA.fields])

    return run


def _spread(files: DataFrame) -> DataFrame:
    """One task per file (up to hash collisions on the path)."""
    n = max(1, files.select("path").count())
    return files.select("path", "content").repartition(n, "path")


def lz4_pieces(files: DataFrame) -> DataFrame:
    """Decode compressed day archives (``path, content``) into pieces."""
    return _spread(files).mapInPandas(_mapper(scan_lz4_file), PIECES_SCHEMA)


def concatenated_pieces(files: DataFrame) -> DataFrame:
    """Split concatenated JSON files (``path, content``) into pieces."""
    return _spread(files).mapInPandas(_mapper(scan_concatenated_file), PIECES_SCHEMA)


def file_day_ms(path):
    """``dayStartMs`` from a path ending in ``archive_<dayStartMs>.lz4``."""
    return F.regexp_extract(path, r"archive_(-?[0-9]+)\.lz4$", 1).try_cast("long")


# The pandas steps above run in Python workers; shipping their code with the
# job lets executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Column expressions over parsed JSON events (Spark ``VARIANT``).

Each event body is parsed once into a variant; everything else reads fields
out of it with these helpers, which keep the JSON types apart: a JSON string
``"1"`` is not the number 1 and ``true`` is not 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text of a JSON string that counts as a number for metrics.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

#: Smallest and largest epoch millisecond in years 0001 to 9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

NUMBER_TYPES = "^(BIGINT|DOUBLE|FLOAT|DECIMAL)"


def key_path(name: str) -> str | None:
    """Variant path of a literal top-level key (a dot is part of the name).

    Paths cannot escape quotes, so a key holding both quote kinds has none.
    """
    if "'" not in name:
        return "$['" + name + "']"
    if '"' not in name:
        return '$["' + name + '"]'
    return None


def parse(raw: Column) -> Column:
    """Parse text into a variant; NULL unless it is exactly one JSON value.

    Spark may parse the text anew for each part of this expression.  For many rows, compute
    :func:`wrapped` as a column first and read it with :func:`unwrapped`.
    """
    return unwrapped(wrapped(raw), raw)


def wrapped(raw: Column) -> Column:
    """Text parsed inside an object with a key behind it, for :func:`unwrapped`."""
    return F.try_parse_json(F.concat(F.lit('{"raw":['), raw, F.lit('],"end of raw":0}')))


def unwrapped(whole: Column, raw: Column) -> Column:
    """The value of a text that was parsed by :func:`wrapped`; NULL unless it is exactly one JSON value.

    The parser stops after the first complete value.  Wrapped in an object with a
    key behind it, a text with anything but white space after its value either
    fails to parse, loses that key or becomes a list of several values.  A text could still
    close the list and open another one; it then has a bracket closed before one opened and
    is tried without the list, where closing it is an error.
    """
    one = F.try_variant_get(whole, "$['end of raw']", "int").isNotNull() & F.try_variant_get(
        whole, "$.raw[1]", "variant"
    ).isNull()
    alone = F.try_parse_json(F.concat(F.lit('{"raw":'), raw, F.lit("}"))).isNotNull()
    one = one & F.when(raw.rlike(r"(?s)\].*\["), alone).otherwise(True)
    return F.when(one, F.try_variant_get(whole, "$.raw[0]", "variant"))


def closed_once(raw: Column) -> Column:
    """Whether a text begins as an object and has its only closing brace at its end.

    If it parses, it is then exactly one JSON value and needs no :func:`wrapped`.
    """
    return raw.startswith("{") & (F.instr(raw, "}") == F.length(raw))


def utf8_text(body: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def field(payload: Column, name: str) -> Column:
    """The value of top-level key ``name`` as a variant.

    SQL NULL when the key is absent; a variant null when it holds JSON null.
    """
    path = key_path(name)
    if path is None:
        return F.try_variant_get(payload, "$", "map<string,variant>")[name]
    return F.try_variant_get(payload, path, "variant")


def json_type(value: Column) -> Column:
    """Spark's name for the JSON type of a variant (``STRING``, ``BIGINT``, ...)."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    return json_type(value).rlike(NUMBER_TYPES)


def is_json_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def as_text(value: Column) -> Column:
    """A variant as a dimension string.

    Strings as they are, integers as their digits, booleans as ``true`` or
    ``false``, arrays and objects as compact JSON; absent or JSON null give NULL.
    """
    return F.try_variant_get(value, "$", "string")


def as_metric(value: Column) -> Column:
    """A variant as a metric input (double).

    A JSON number gives its value and a string holding a decimal number gives
    that number; anything else, absent and JSON null included, gives 0.
    """
    return F.coalesce(as_metric_or_null(value), F.lit(0.0))


def as_metric_or_null(value: Column) -> Column:
    """Like :func:`as_metric` but NULL where :func:`as_metric` would give 0."""
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_number(value), F.try_variant_get(value, "$", "double"))
        .when(is_json_string(value) & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def as_long_metric(value: Column) -> Column:
    """A metric input truncated toward zero to a 64-bit integer."""
    return F.coalesce(as_long_metric_or_null(value), F.lit(0).cast("long"))


def as_long_metric_or_null(value: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_number(value), F.try_variant_get(value, "$", "long"))
        .when(
            is_json_string(value) & text.rlike(DECIMAL_TEXT),
            text.try_cast("decimal(38,10)").try_cast("long"),
        )
    )


def as_epoch_ms(value: Column) -> Column:
    """A JSON number truncated toward zero to epoch ms, NULL unless in years 1-9999."""
    return in_years(as_whole(value))


def as_whole(value: Column) -> Column:
    """A JSON number truncated toward zero to a 64-bit integer, else NULL."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "long"))


def in_years(ms: Column) -> Column:
    """Epoch ms, NULL unless in years 1-9999."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def as_multi_value(value: Column) -> Column:
    """A variant as a multi-valued dimension: a sorted array of strings.

    Arrays give their elements as strings (non-strings as compact JSON, JSON
    null as ``null``), sorted in binary order with repeats kept; a single
    value is wrapped; absent or JSON null give NULL.
    """
    elements = F.try_variant_get(value, "$", "array<variant>")
    as_strings = F.transform(
        elements, lambda e: F.coalesce(F.try_variant_get(e, "$", "string"), F.lit("null"))
    )
    single = as_text(value)
    return F.when(elements.isNotNull(), F.array_sort(as_strings)).when(
        single.isNotNull(), F.array(single)
    )

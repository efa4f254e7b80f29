"""Strict, typed reading of JSON text, entirely inside the JVM.

Request bodies and token claims arrive as JSON text.  The service's readers
are strict: the text must be exactly one JSON object, a field holding a
number is not a string, JSON ``null`` is present but not a string.  Spark's
``from_json`` coerces any value into a string column, so these helpers parse
into VARIANT and look at each field's JSON type instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, escapes included; possessive so long strings never
# backtrack.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# JSON's own white space.
_JSON_WS = r"[ \t\n\r]"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Whole numbers of more digits than a column holds are kept as this one.
_LARGEST = "9" * 38


def _brackets(text: Column) -> Column:
    """The brackets and braces of ``text`` outside JSON strings, in order."""
    return F.regexp_replace(F.regexp_replace(text, _JSON_STRING, '""'), r"[^\[\]{}]", "")


def _closes_once(brackets: Column) -> Column:
    """True when ``brackets`` return to depth zero exactly once, end there,
    and never go below it.

    The parser reads the first JSON value and ignores what follows it; this
    scan is what rejects a second value or stray text after the first.
    """
    def step(acc, c):
        closer = c.isin("}", "]")
        depth = acc["d"] + F.when(c.isin("{", "["), 1).when(closer, -1).otherwise(0)
        returns = acc["z"] + F.when(closer & (acc["d"] == 1), 1).otherwise(0)
        return F.struct(depth.alias("d"), returns.alias("z"), F.least(acc["m"], depth).alias("m"))

    start = F.struct(F.lit(0).alias("d"), F.lit(0).alias("z"), F.lit(0).alias("m"))
    return F.aggregate(F.split(brackets, ""), start, step,
                       lambda acc: (acc["z"] == 1) & (acc["d"] == 0) & (acc["m"] >= 0))


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object (surrounding JSON
    white space allowed), else NULL.

    A text that parses and starts with ``{`` holds an object first; it is the
    only value when the text ends with ``}`` and, for nested texts, the
    bracket scan finds no second value.  Flat objects, the common case, skip
    the scan."""
    parsed = F.try_parse_json(text)
    starts = text.rlike("^" + _JSON_WS + r"*\{")
    ends = text.rlike(r"\}" + _JSON_WS + r"*\z")
    # Two bracket characters in all, the first '{' and the last '}': flat.
    flat = (F.length(text) - F.length(F.translate(text, "{}[]", ""))) == 2
    brackets = _brackets(text)
    single = (F.when(flat, F.lit(True))
               .when(brackets == "{}", F.lit(True))
               .otherwise(_closes_once(brackets)))
    return F.when(parsed.isNotNull() & starts & ends & single, parsed)


def json_type(obj: Column, field: str) -> Column:
    """JSON type of ``obj.field``: 'STRING', 'BIGINT', 'VOID' (JSON null),
    'OBJECT<...>', ...; NULL when the field is absent."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{field}", "variant"))


def json_string(obj: Column, field: str) -> Column:
    """``obj.field`` when it is a JSON string (escapes decoded), else NULL."""
    return F.when(json_type(obj, field) == "STRING",
                  F.try_variant_get(obj, f"$.{field}", "string"))


def _whole_number(digits: Column) -> Column:
    """``digits``, with or without a minus sign, as decimal(38,0); NULL for any
    other text.  A longer number becomes the largest or smallest one."""
    sign = F.when(digits.startswith("-"), "-").otherwise("")
    size = F.regexp_extract(digits, r"\A-?0*([0-9]*)\z", 1)
    kept = F.when(F.length(size) > 38, _LARGEST).when(size == "", "0").otherwise(size)
    return F.when(digits.rlike(r"\A-?[0-9]+\z"), F.concat(sign, kept).cast("decimal(38,0)"))


def json_integer(obj: Column, field: str, text: Column) -> Column:
    """``obj.field`` as a whole number when it is a JSON integer or a string of
    decimal digits, else NULL.  ``text`` is the JSON text of ``obj``: parsing
    turns ``17.0`` and numbers of many digits into the same types, so those are
    told apart by how they are written."""
    kind = json_type(obj, field)
    said = F.try_variant_get(obj, f"$.{field}", "string")
    return (F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(obj, f"$.{field}", "decimal(38,0)"))
             .when((kind == "STRING") & said.rlike(r"\A[0-9]+\z"), _whole_number(said))
             .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
                   _whole_number(F.get_json_object(text, f"$.{field}"))))


def json_string_list(obj: Column, field: str) -> Column:
    """``obj.field`` as array<string> when it is a JSON array whose elements
    are all strings (an empty array included), else NULL."""
    kind = json_type(obj, field)
    values = F.try_variant_get(obj, f"$.{field}", "array<string>")
    is_list = kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_list & ~F.exists(values, lambda v: v.isNull()), values)

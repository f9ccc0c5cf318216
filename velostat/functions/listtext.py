"""Bracketed list text of the KPI file, in both directions.

The KPI file stores lists in the notation of Python literals:
``[('Cedar', 3),("Ash's Yard", 2)]`` - elements joined by a bare comma, a pair
written ``(a, b)``, NULL written ``None``, and a string in single quotes, or in
double quotes when it holds an apostrophe and no double quote.  Inside a
string, backslash and the chosen quote are escaped with a backslash and ASCII
control characters are written ``\\t``, ``\\n``, ``\\r`` or ``\\xhh``.

Both directions are built from Spark expressions, so they run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE = "None"

# Named escapes of Python string literals.
NAMED_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
# Other ASCII control characters are written as \xhh.
HEX_ESCAPED = [chr(c) for c in list(range(0x20)) + [0x7F] if chr(c) not in NAMED_ESCAPES]


def number_text(value: Column) -> Column:
    """Integers as digits, doubles as their shortest round-trip text (always with a point)."""
    return F.coalesce(value.cast("string"), F.lit(NONE))


def string_text(value: Column) -> Column:
    """A string written as a Python literal; NULL as ``None``."""
    body = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in NAMED_ESCAPES.items():
        body = F.replace(body, F.lit(raw), F.lit(esc))
    for ch in HEX_ESCAPED:
        body = F.replace(body, F.lit(ch), F.lit(f"\\x{ord(ch):02x}"))
    use_double = F.contains(value, F.lit("'")) & ~F.contains(value, F.lit('"'))
    single = F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), body, F.lit('"'))
    return F.when(value.isNull(), F.lit(NONE)).when(use_double, double).otherwise(single)


def pair_list_text(arr: Column, key: str, value: str, key_is_string: bool = False) -> Column:
    """``[(k, v),(k, v)]`` for an array of structs; ``[]`` when empty."""
    key_text = string_text if key_is_string else number_text

    def elem(e: Column) -> Column:
        return F.concat(F.lit("("), key_text(e[key]), F.lit(", "), number_text(e[value]), F.lit(")"))

    return F.concat(F.lit("["), F.array_join(F.transform(arr, elem), ","), F.lit("]"))


def triple_text(struct: Column, fields: list[str]) -> Column:
    """``[a,b,c]`` for the fields of a struct of numbers."""
    return F.concat(
        F.lit("["), F.concat_ws(",", *[number_text(struct[f]) for f in fields]), F.lit("]")
    )


# A pair element: a quoted string (either quote, backslash escapes) or a bare
# token, then comma-space and a number or None.
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
PAIR_PATTERN = r"\((" + _QUOTED + r"|[^,()]+), (None|[-+0-9.eE]+|nan|inf|-inf)\)"
# Tokens of a quoted string body: \xhh escapes, other backslash escapes, plain runs.
_BODY_TOKEN = r"\\x[0-9a-fA-F]{2}|\\.|[^\\]+"


def _unescape(body: Column) -> Column:
    tokens = F.regexp_extract_all(body, F.lit(_BODY_TOKEN), 0)

    def decode(t: Column) -> Column:
        named = F.when(t == "\\t", "\t").when(t == "\\n", "\n").when(t == "\\r", "\r")
        hexed = F.when(
            t.startswith("\\x") & (F.length(t) == 4),
            F.chr(F.conv(F.substring(t, 3, 2), 16, 10).cast("long")),
        )
        escaped = F.when(t.startswith("\\") & (F.length(t) == 2), F.substring(t, 2, 1))
        return F.coalesce(named, hexed, escaped, t)

    return F.array_join(F.transform(tokens, decode), "")


def string_value(token: Column) -> Column:
    """Inverse of ``string_text``."""
    quoted = token.startswith("'") | token.startswith('"')
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(token == NONE, F.lit(None).cast("string")).when(quoted, _unescape(inner)).otherwise(token)


def _number_value(token: Column, dtype: str) -> Column:
    return F.when(token == NONE, F.lit(None).cast(dtype)).otherwise(token.try_cast(dtype))


def pair_list_value(text: Column, key: str, key_type: str, value: str, value_type: str) -> Column:
    """Inverse of ``pair_list_text``: ``array<struct<key, value>>`` in text order; NULL text gives NULL."""
    keys = F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 1)
    vals = F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 2)
    zipped = F.arrays_zip(keys.alias("k"), vals.alias("v"))
    key_of = (lambda t: string_value(t)) if key_type == "string" else (lambda t: _number_value(t, key_type))
    return F.transform(
        zipped,
        lambda e: F.struct(key_of(e["k"]).alias(key), _number_value(e["v"], value_type).alias(value)),
    )


def triple_value(text: Column, fields: list[str]) -> Column:
    """Inverse of ``triple_text`` into a struct of doubles."""
    parts = F.split(F.regexp_replace(text, r"^\[|\]$", ""), ",")
    return F.when(
        text.isNotNull(),
        F.struct(*[_number_value(F.trim(F.get(parts, i)), "double").alias(f) for i, f in enumerate(fields)]),
    )

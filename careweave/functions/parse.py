"""Parsing of raw text cells: symptom lists and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careweave.functions.text import strip_ws

# A decimal number with optional sign, point and exponent (no 'd'/'f' suffix,
# no 'NaN' or 'Infinity').
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"

_QUOTED = r"'[^'\\\n]*'|" + r'"[^"\\\n]*"'
_BARE = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|None|True|False"
_ITEM = rf"(?:{_QUOTED}|{_BARE})"
_S = r"[ \t\n\r\x0b\x0c]*"
# A whole cell that is a flat list literal: quoted strings, numbers, None,
# True or False, separated by commas, a trailing comma allowed.
LIST_LITERAL_PATTERN = rf"^\[{_S}(?:{_ITEM}(?:{_S},{_S}{_ITEM})*{_S},?)?{_S}\]$"
LIST_ITEM_PATTERN = rf"({_QUOTED}|{_BARE})"


def to_number(c) -> Column:
    """The stripped text as a double when it is a decimal number, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_symptoms(c, stripped: bool = False) -> Column:
    """Turn a raw SYMPTOMS cell into a list of lower-case tokens.

    Null, blank and 'nan' give []. A flat list literal gives its items as text;
    otherwise the cell is split on ';' when present, else on ','. Tokens are
    stripped and lower-cased, empty ones dropped; order and repeats are kept.
    Pass ``stripped=True`` when the column already had white space removed
    (a prior projection), so the strip runs once per cell.
    """
    s = (F.col(c) if isinstance(c, str) else c) if stripped else strip_ws(c)
    empty = F.array().cast("array<string>")
    items = F.regexp_extract_all(s, F.lit(LIST_ITEM_PATTERN), 1)
    literal_tokens = F.transform(
        items,
        lambda x: F.when(
            (F.substring(x, 1, 1) == F.lit("'")) | (F.substring(x, 1, 1) == F.lit('"')),
            F.substring(x, F.lit(2), F.length(x) - 2),
        ).otherwise(
            F.when(x.isin("None", "True", "False"), x)
            .when(x.rlike(INTEGER_PATTERN), x.try_cast("bigint").cast("string"))
            .otherwise(x.try_cast("double").cast("string"))
        ),
    )
    low = F.lower(s)
    pieces = F.when(low.contains(";"), F.split(low, ";", -1)).otherwise(F.split(low, ",", -1))
    split_tokens = F.filter(F.transform(pieces, strip_ws), lambda t: t != F.lit(""))
    literal = F.filter(F.transform(literal_tokens, lambda t: F.lower(strip_ws(t))), lambda t: t != F.lit(""))
    is_literal = (F.substring(s, 1, 1) == F.lit("[")) & s.rlike(LIST_LITERAL_PATTERN)
    tokens = F.when(is_literal, literal).otherwise(split_tokens)
    return F.when(s.isNull() | (s == "") | (F.lower(s) == "nan"), empty).otherwise(tokens)

"""Text cleaning: white space, missing values, case, routine-visit test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when ids and labels are stripped: every
# character for which Python's str.isspace() is true (ASCII controls \t..\r,
# the file/group/record/unit separators \x1c-\x1f, space, NEL, no-break space,
# ogham space, the en/em spaces  - , line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Cell texts that mean "missing" when raw tables are loaded.
MISSING_SPELLINGS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Substrings that mark a routine visit, whose records may take all of the
# patient's care plans when no plan names the pathology.
ROUTINE_KEYWORDS = ("medication review", "preventive", "check", "screening")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends; inner text and case are kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def null_spellings(c) -> Column:
    """Null for cells that are exactly one of the missing-value spellings."""
    col = _col(c)
    return F.when(col.isin(*MISSING_SPELLINGS), F.lit(None).cast("string")).otherwise(col)


def clean_id(c) -> Column:
    """Comparable patient id: stripped, case kept, a missing id becomes 'nan'."""
    return F.coalesce(strip_ws(c), F.lit("nan"))


def clean_text(c, missing: str = "") -> Column:
    """Stripped, lower-cased label; a missing value (or the text 'nan') becomes ``missing``."""
    low = F.lower(strip_ws(c))
    return F.when(low.isNull() | (low == "nan"), F.lit(missing)).otherwise(low)


def is_routine(c, keywords=ROUTINE_KEYWORDS) -> Column:
    """True when the (cleaned) pathology names a routine visit."""
    col = _col(c)
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | col.contains(kw)
    return cond

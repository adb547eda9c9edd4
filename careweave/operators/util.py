"""Small shared helpers: literal lookups and unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_map(keys: list, values: list) -> Column:
    """A constant map column built from two driver-side lists (a single literal)."""
    return F.map_from_arrays(F.lit(list(keys)), F.lit(list(values)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

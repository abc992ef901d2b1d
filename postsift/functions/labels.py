"""Label codes as map lookups (no learned indexing: codes are given, never fitted)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELEVANCE_CODES = {"irrelevant": 0, "relevant": 1}


def encode_labels(col: Column, codes: Mapping, input_type: T.DataType | None = None) -> Column:
    """Map values through ``codes``.

    A string that is not a key (any case or white-space difference counts)
    gives NULL.  For an integer input column a miss returns the input value.
    """
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(int(v))]
    lookup = F.create_map(*pairs)
    hit = F.try_element_at(lookup, col)
    if isinstance(input_type, T.IntegralType):
        return F.coalesce(hit.cast(input_type), col)
    return hit.cast("int")

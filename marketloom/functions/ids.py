"""Compact binary encoding of IDs for equality comparisons. IDs make up most of the data shuffled in a join."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED_BYTES = 16
_HEX_ID = rf"\A[0-9a-f]{{{2 * _PACKED_BYTES}}}\z"


def pack_id(id_col: Column) -> Column:
    """Encode an ID as binary, preserving equality and nulls but not sort order.

    An ID of 32 lowercase hex digits becomes 16 bytes. Any other ID is prefixed to exceed that length and avoid collisions.
    """
    prefixed_id = F.concat(F.lit(bytes(_PACKED_BYTES + 1)), id_col.cast("binary"))
    return F.when(id_col.rlike(_HEX_ID), F.unhex(id_col)).otherwise(prefixed_id)


def with_packed_ids(df: DataFrame, id_cols: Collection[str]) -> DataFrame:
    """Pack the given ID columns, skipping any that are not in ``df``."""
    return df.withColumns(
        {
            name: pack_id(F.col(name).cast("string"))
            for name in id_cols
            if name in df.columns
        }
    )

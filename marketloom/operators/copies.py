"""Detection of candidate duplicates in a large table without shuffling its unique rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.runtime import stage

# 8 MB of hashes.
MAX_BROADCAST_HASHES = 1_000_000


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique keys and candidate duplicates.

    Only a hash of the keys is shuffled, and this runs eagerly. Hashes can collide, so the candidates' keys must
    still be compared. If there are too many duplicate hashes to broadcast, all rows are returned as candidates.
    ``df`` is re-read for each output.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = stage(
        df.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(F.col("count") > 1)
        .select("_hash")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_HASHES:
        return df.limit(0), df
    broadcast_hashes = F.broadcast(duplicate_hashes)
    hash_condition = key_hash == duplicate_hashes["_hash"]
    return df.join(broadcast_hashes, hash_condition, "anti"), df.join(
        broadcast_hashes, hash_condition, "semi"
    )

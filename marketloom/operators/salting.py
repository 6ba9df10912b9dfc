"""Skew-aware joins between a large, unaggregated table and a dimension table.

Adaptive query execution detects skew from compressed partition sizes. Duplicate rows compress to
almost nothing, so a third of a table can end up in one task undetected. When rows cannot be aggregated
before a join, their hot keys are therefore salted explicitly.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join
from marketloom.operators.leaders import top_n_with_total

# A key is hot if it accounts for more than 1/200 of the rows, so there are fewer than 200 hot keys.
MAX_HOT_KEYS = 200

_SAMPLE_FRACTION = 0.01

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()


def salted_lookup_join(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`~marketloom.operators.combine.lookup_join`, handling skew caused by duplicate rows.

    ``dim_df`` is broadcast if the total size of its sources is within the session's broadcast threshold.
    Otherwise, hot keys are detected once per table and join key. Their rows in ``df`` are salted, and their
    dimension rows are replicated for every salt. ``origin`` is an optional table with the same keys as ``df``
    that is cheaper to sample. A row that matches several dimension rows is joined to each of them.
    """
    if _fits_broadcast(dim_df):
        return lookup_join(df, F.broadcast(dim_df), key, how)
    key_source = df if origin is None else origin
    cached_hot_keys = _hot_key_cache.setdefault(key_source, {})
    if key not in cached_hot_keys:
        cached_hot_keys[key] = _hot_keys(key_source, key)
    hot_keys = cached_hot_keys[key]
    if not hot_keys:
        return lookup_join(df, dim_df, key, how)

    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Unlike a random salt, the partition ID stays the same when a task is retried.
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return lookup_join(
        salted, dim_df.withColumn("_salt", F.explode(all_salts)), [key, "_salt"], how
    ).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's sources is within the broadcast threshold.

    Spark's own estimate is unusable for the result of a join. A source of unknown size is treated as too large.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the hot keys from a sample. Sampling error affects only partitioning, never the join result."""
    counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    top_keys = top_n_with_total(counts, key, "count", MAX_HOT_KEYS).collect()
    return [
        value
        for value, count, total in top_keys
        if count > max(1, total / MAX_HOT_KEYS)
    ]

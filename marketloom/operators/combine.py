"""Join and union helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LISTED_KEYS = 200
# About 30 MB of ids.
MAX_BROADCAST_KEYS = 500_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with a skew-tolerant many-to-one join.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if its runtime size is small, and otherwise
    splits skewed partitions across tasks. Splitting requires that both sides come directly from a
    shuffle that no later step relies on, which no longer holds once an adjacent step groups or joins
    by the same key. Adding the key's hash to the join condition forces dedicated shuffles, so skew
    handling always applies. A join with a unique key on both sides does not need this.

    With ``match_nulls``, join keys are compared with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_member_{key}" for key in keys}
    key_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*key_aliases.values())
    # Equal values of different types hash differently, so cast the lookup keys to the left side's types.
    key_types = dict(df.dtypes)
    aliased_lookup = lookup_df.withColumns(
        {alias: F.col(key).cast(key_types[key]) for key, alias in key_aliases.items()}
    )
    return df.join(
        aliased_lookup.drop(*keys), [hash_condition, *key_conditions], how
    ).drop(*key_aliases.values())


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose non-null key is in ``batch``, which must be cheap to re-read.

    The batch is counted eagerly. A small key set becomes a pushed-down filter, letting the scan skip most of a
    sorted table. A medium one is broadcast, and the table is shuffled only when the batch is itself large.
    """
    keys = batch.select(key).dropna()
    num_keys = keys.count()
    if num_keys <= MAX_LISTED_KEYS:
        return table.filter(F.col(key).isin([value for (value,) in keys.collect()]))
    return lookup_join(
        table,
        F.broadcast(keys) if num_keys <= MAX_BROADCAST_KEYS else keys.distinct(),
        key,
        "semi",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

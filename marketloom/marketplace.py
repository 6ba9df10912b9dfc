"""Storage-agnostic access to the cleaned marketplace tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.ids import with_packed_ids
from marketloom.plans.cleaning import clean_table
from marketloom.schemas import CLEAN_SCHEMAS, PRODUCT_RENAMES
from marketloom.sources.parquet import read_raw
from marketloom.sources.warehouse import Warehouse

TableLoader = Callable[[str], DataFrame]


class Marketplace:
    """The input tables for every analysis, loaded lazily on first access.

    ``table_loader`` returns a cleaned table by name, like ``spark.table``, and the optional ``raw_loader`` returns
    the corresponding raw table. ``is_bucketed`` indicates that the tables are bucketed by ``order_id``.
    """

    def __init__(
        self,
        table_loader: TableLoader,
        raw_loader: TableLoader | None = None,
        is_bucketed: bool = False,
    ):
        self._table = cache(table_loader)
        self._raw = raw_loader
        self.is_bucketed = is_bucketed

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> Marketplace:
        """Clean raw tables on the fly."""
        return cls(partial(clean_table, raw=raw.__getitem__), raw.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Read raw Parquet tables from ``data_dir`` and clean them on the fly."""
        raw_loader = partial(read_raw, spark, data_dir)
        return cls(partial(clean_table, raw=raw_loader), raw_loader)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: Warehouse) -> Marketplace:
        """Read already cleaned tables from the warehouse. This is faster when running many analyses."""
        return cls(partial(warehouse.read, spark), is_bucketed=warehouse.is_bucketed)

    def packing(self, id_cols: Collection[str]) -> Marketplace:
        """Return the same tables with ``id_cols`` packed, for analyses that do not output those ids.

        Bucketed tables are returned unchanged to preserve their bucketing.
        """
        return (
            self
            if self.is_bucketed
            else Marketplace(lambda name: with_packed_ids(self._table(name), id_cols))
        )

    def tables(
        self, names: tuple[str, ...] = tuple(CLEAN_SCHEMAS)
    ) -> dict[str, DataFrame]:
        """Return the requested tables keyed by name (all eight by default)."""
        return {name: self._table(name) for name in names}

    @property
    def orders(self) -> DataFrame:
        """One row per order, with parsed timestamps, ``delivery_days`` and ``delay_days``."""
        return self._table("orders")

    @property
    def order_items(self) -> DataFrame:
        """One row per unit sold."""
        return self._table("order_items")

    @property
    def customers(self) -> DataFrame:
        """One row per ``customer_id``, which is assigned per order; ``customer_unique_id`` identifies the customer."""
        return self._table("customers")

    @property
    def payments(self) -> DataFrame:
        """One row per payment towards an order."""
        return self._table("payments")

    @property
    def reviews(self) -> DataFrame:
        """The latest review of each reviewed order."""
        return self._table("reviews")

    @property
    def products(self) -> DataFrame:
        """One row per product, with its English category."""
        return self._table("products")

    @property
    def product_details(self) -> DataFrame:
        """Like :attr:`products`, but skips the translation join where possible. Use when no English category is needed."""
        return (
            self._raw("products").withColumnsRenamed(PRODUCT_RENAMES)
            if self._raw
            else self.products
        )

    @property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self._table("sellers")

    @property
    def geolocation(self) -> DataFrame:
        """One row per zip prefix, with its mean coordinates."""
        return self._table("geolocation")

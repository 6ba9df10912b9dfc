"""Warehouse backends for storing and querying cleaned tables: the Spark catalog or a relational database."""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import MissingInputError
from marketloom.functions.ids import with_packed_ids
from marketloom.runtime import TABLE_COMPRESSION, new_scratch_path
from marketloom.sources import files

# "Table not found" SQLSTATEs for PostgreSQL, MySQL, SQL Server, Db2 and Derby, plus Derby's "schema not found".
_MISSING_TABLE_STATES = frozenset(
    {"42P01", "42S02", "S0002", "42704", "42X05", "42Y07"}
)

_catalog_lock = threading.Lock()


class Warehouse(Protocol):
    """Interface to a collection of stored tables."""

    @property
    def address(self) -> str:
        """A string that uniquely identifies this warehouse."""

    @property
    def is_bucketed(self) -> bool:
        """Whether an order's rows are co-located in the same bucket across tables."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a stored table."""

    def holds(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and is ready to read."""

    def count(self, spark: SparkSession, table: str) -> DataFrame:
        """Count the table's rows in the backend and return a single row with ``rows_stored``."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """Parquet tables under ``location``, registered in a Spark catalog database.

    If ``order_buckets`` is set, tables with an ``order_id`` column are bucketed by it. This adds one
    shuffle at load time but avoids shuffles in later per-order aggregations and joins. Buckets cannot
    be split, so leave it unset if the data is heavily skewed towards a single order.
    """

    database: str
    location: str
    order_buckets: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> CatalogWarehouse:
        """Create an empty warehouse in shared scratch storage."""
        location = new_scratch_path(spark, "warehouse")
        return cls(location.rpartition("/")[2].replace("-", "_"), location)

    @property
    def address(self) -> str:
        return f"{self.database}@{self.location}"

    @property
    def is_bucketed(self) -> bool:
        return bool(self.order_buckets)

    def replace(self, table: str, df: DataFrame) -> None:
        path = self._path(df.sparkSession, table)
        files.require_replaceable(df.sparkSession, path)
        self._create_database(df.sparkSession)
        writer = df.write
        if self.order_buckets and "order_id" in df.columns:
            repartitioned_df = df.repartition(self.order_buckets, "order_id")
            writer = repartitioned_df.write.bucketBy(
                self.order_buckets, "order_id"
            ).sortBy("order_id")
        writer = writer.option("compression", TABLE_COMPRESSION)
        writer.saveAsTable(
            f"{self.database}.{table}", format="parquet", mode="overwrite", path=path
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        name = f"{self.database}.{table}"
        path = self._path(spark, table)
        if not self.holds(spark, table):
            raise MissingInputError(
                f"The table {name} has not been stored completely at {path}"
            )
        # Without a metastore, table registrations are lost when the application ends.
        if not spark.catalog.tableExists(name):
            self._create_database(spark)
            return spark.catalog.createTable(name, path, "parquet")
        # A later load into the same database may have pointed this table name at a different location.
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
            ).first()[0]
        )
        location_matches = (
            files.qualify_path(spark, unquote(metadata["location"])) == path
        )
        return spark.table(name) if location_matches else spark.read.parquet(path)

    def holds(self, spark: SparkSession, table: str) -> bool:
        return files.is_complete(spark, f"{self.location}/{table}")

    def count(self, spark: SparkSession, table: str) -> DataFrame:
        return self.read(spark, table).agg(F.count("*").alias("rows_stored"))

    def _path(self, spark: SparkSession, table: str) -> str:
        # The catalog would resolve a relative path against its own default directory.
        return files.qualify_path(spark, f"{self.location}/{table}")

    def _create_database(self, spark: SparkSession) -> None:
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location"
        with _catalog_lock:
            spark.sql(
                statement,
                args={
                    "name": self.database,
                    "location": files.qualify_path(spark, self.location),
                },
            )


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in a relational database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    Spark reads a table over a single connection unless ``partitioning`` provides the options
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` for that table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    max_connections: int = 16
    partitioning: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @property
    def address(self) -> str:
        return self.url

    @property
    def is_bucketed(self) -> bool:
        return False

    def replace(self, table: str, df: DataFrame) -> None:
        jdbc_options = {
            "dbtable": table,
            "batchsize": self.batch_size,
            "numPartitions": self.max_connections,
        }
        df.write.format("jdbc").mode("overwrite").options(
            **self._with_connection(jdbc_options)
        ).save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        jdbc_options = {"dbtable": table, **self.partitioning.get(table, {})}
        return (
            spark.read.format("jdbc")
            .options(**self._with_connection(jdbc_options))
            .load()
        )

    def holds(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table)
        except Py4JJavaError as error:
            if _MISSING_TABLE_STATES.isdisjoint(
                _iter_sql_states(spark, error.java_exception)
            ):
                raise
            return False
        return True

    def count(self, spark: SparkSession, table: str) -> DataFrame:
        count_df = self.query(spark, f"SELECT COUNT(*) AS n FROM {table}")
        return count_df.select(count_df[0].cast("bigint").alias("rows_stored"))

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database, in its native SQL dialect."""
        return (
            spark.read.format("jdbc")
            .options(**self._with_connection({"query": statement}))
            .load()
        )

    def _with_connection(self, jdbc_options: Mapping[str, object]) -> dict[str, object]:
        return {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": self.batch_size,
            **self.options,
            **jdbc_options,
        }


def _iter_sql_states(spark: SparkSession, error: JavaObject | None) -> Iterator[str]:
    """Yield the SQLSTATE of each ``SQLException`` in an exception's cause chain."""
    while error is not None:
        if is_instance_of(spark.sparkContext._gateway, error, "java.sql.SQLException"):
            yield error.getSQLState()
        error = error.getCause()


def create_sql_session(
    spark: SparkSession,
    warehouse: Warehouse,
    tables: Iterable[str],
    packed_ids: Collection[str] = (),
) -> SparkSession:
    """Create a session with the caller's config and register the tables as temp views under their unqualified names.

    The views are isolated from the caller's, so names cannot conflict. ``packed_ids`` lists ID columns that the SQL
    only compares and counts. They are packed into a compact form, unless that would defeat bucketing.
    """
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    # Hand-written SQL chains joins on the same key, where AQE splits skewed partitions only when forced.
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    for table in tables:
        df = warehouse.read(session, table)
        (
            df if warehouse.is_bucketed else with_packed_ids(df, packed_ids)
        ).createOrReplaceTempView(table)
    return session

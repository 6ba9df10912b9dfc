"""Helpers for building small raw test tables from dictionaries. Columns omitted from a row default to null."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketloom import Marketplace
from marketloom.schemas import EXTRACT_SCHEMAS, MONEY_TYPE, RAW_SCHEMAS, TIMESTAMP_TYPE
from marketloom.sources.parquet import get_raw_file_name

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY_TYPE: pa.decimal128(18, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in RAW_SCHEMAS[table].items()}
        ),
    )


def make_raw_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_marketplace(spark: SparkSession, **tables: Sequence[dict]) -> Marketplace:
    return Marketplace.from_raw(
        {table: make_raw_df(spark, table, rows) for table, rows in tables.items()}
    )


def add_file(data_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Append a new Parquet part file to a raw table."""
    table_dir = data_dir / get_raw_file_name(table)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to a data directory. Omitted tables are written with no rows."""
    for table in RAW_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{get_raw_file_name(table)}").to_pylist()
        for table in RAW_SCHEMAS
    }


def write_csv_extract(extract_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the nine CSV files with Python's csv module to simulate a source system extract."""
    extract_dir.mkdir(exist_ok=True)
    for table, columns in EXTRACT_SCHEMAS.items():
        with open(
            extract_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(columns))
            writer.writeheader()
            writer.writerows(tables[table])
    return str(extract_dir)


def order(
    order_id,
    purchased="2018-01-10",
    delivered=None,
    estimated=None,
    status="delivered",
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": f"buyer of {order_id}",
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
        **overrides,
    }


def buyer(order_id, customer_unique_id, state=None) -> dict:
    return {
        "customer_id": f"buyer of {order_id}",
        "customer_unique_id": customer_unique_id,
        "customer_state": state,
    }


def item(order_id, price, product="p", seller="s", position=1) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": product,
        "seller_id": seller,
        "price": None if price is None else Decimal(str(price)),
    }


def review(
    order_id, score, answered_at="2018-02-01", review_id="r", **overrides
) -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_answer_timestamp": answered_at,
        **overrides,
    }

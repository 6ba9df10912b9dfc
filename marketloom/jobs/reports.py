"""Reporting jobs on the warehouse tables: SQL query results, chart datasets and customer segments."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.jobs.load import store_cleaned_tables
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import union_by_name
from marketloom.plans import business, charts, rfm, sales
from marketloom.runtime import run_concurrently, materialize, new_scratch_path
from marketloom.sources import csv_files
from marketloom.sources.parquet import replace_tables
from marketloom.sources.sql_script import parse_named_statements, run_script
from marketloom.sources.warehouse import JdbcWarehouse, Warehouse, create_sql_session

SEGMENT_TABLES = ("orders", "order_items", "customers")
CHART_TABLES = (*SEGMENT_TABLES, "reviews", "products")
QUESTION_TABLES = (*CHART_TABLES, "payments", "sellers")

# Join keys never appear in a report. The customer key appears only in the customer segment export.
JOIN_KEYS = ("order_id", "customer_id", "product_id")
INTERNAL_ID_COLUMNS = (*JOIN_KEYS, sales.CUSTOMER_KEY)

# Column mappings for the overview tables: result name -> {overview column: source column}.
QUESTION_COLUMNS = {
    "Q1": {"orders": "total_orders", "figure": "revenue"},
    "Q2": {"label": "month", "figure": "revenue"},
    "Q3": {"label": "category", "orders": "orders", "figure": "revenue"},
    "Q4": {"label": "customer_state", "orders": "orders", "figure": "revenue"},
    "Q5": {"label": "payment_type", "orders": "orders", "figure": "total_value"},
    "Q6": {
        "label": "delivery_bucket",
        "orders": "orders",
        "figure": "avg_review_score",
    },
    "Q7": {"label": "seller_id", "orders": "orders", "figure": "revenue"},
}
CHART_COLUMNS = {
    "monthly_revenue": {"label": "month", "figure": "revenue"},
    "top_categories": {
        "label": "category",
        "figure": "revenue",
        "share_pct": "share_pct",
    },
    "top_states": {"label": "state", "figure": "revenue"},
    "delay_vs_review": {
        "label": "delivery_bucket",
        "figure": "avg_review_score",
        "orders": "orders",
        "figure_text": "label",
    },
}

_STORED_ORDER_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


class SegmentExports(NamedTuple):
    """The outputs of :func:`export_segments`, read back from CSV."""

    rfm_customers: DataFrame
    rfm_summary: DataFrame
    repeat_rate: DataFrame
    segments_chart: DataFrame


def business_questions() -> str:
    """Return the SQL script for the seven standard business questions."""
    return (
        resources.files(__package__)
        .joinpath("business_questions.sql")
        .read_text(encoding="utf-8")
    )


def execute_warehouse_queries(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str,
    script: str | None = None,
    tables: tuple[str, ...] = QUESTION_TABLES,
) -> dict[str, DataFrame]:
    """Run a SQL script (default: the business questions) on ``tables`` and write each result, preserving row order."""
    session = create_sql_session(
        spark, warehouse, tables, packed_ids=() if script else INTERNAL_ID_COLUMNS
    )
    results = replace_tables(
        session, run_script(session, script or business_questions()), output_dir
    )
    return _read_in_stored_order(spark, results, output_dir)


def execute_database_queries(
    spark: SparkSession, database: JdbcWarehouse, output_dir: str, script: str
) -> dict[str, DataFrame]:
    """Push a script's queries down to the database, in its own SQL dialect. Only the results are transferred."""
    results = {
        name: database.query(spark, statement)
        for name, statement in parse_named_statements(script).items()
    }
    return _read_in_stored_order(
        spark, replace_tables(spark, results, output_dir), output_dir
    )


def write_chart_datasets(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str,
    first_month: str = charts.FIRST_MONTH,
    last_month: str = charts.LAST_MONTH,
    top_n: int = business.TOP_N,
) -> dict[str, DataFrame]:
    """Write one dataset per chart, in plotting order, overwriting any previous output."""
    market = Marketplace.from_warehouse(spark, warehouse).packing(INTERNAL_ID_COLUMNS)
    revenue_df = materialize(charts.revenue_cells(market))
    datasets = {
        "monthly_revenue": charts.build_monthly_revenue_chart(
            revenue_df, first_month, last_month
        ),
        "top_categories": charts.build_top_categories_chart(
            revenue_df.dropna(subset="category"), top_n
        ),
        "top_states": charts.build_top_states_chart(
            revenue_df.filter("has_customer"), top_n
        ),
        "delay_vs_review": charts.build_delay_review_chart(market),
    }
    return _read_in_stored_order(
        spark, replace_tables(spark, datasets, output_dir), output_dir
    )


def _read_in_stored_order(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Read tables back in written row order. Spark reads the largest files first, so the rows must be re-sorted."""
    return {
        name: spark.read.schema(df.schema)
        .parquet(f"{base_dir}/{name}")
        .orderBy(*_STORED_ORDER_COLUMNS)
        for name, df in tables.items()
    }


def export_segments(
    spark: SparkSession, market: Marketplace, output_dir: str
) -> SegmentExports:
    """Segment all customers and export the customers, summary, repeat rate and chart data as CSV.

    Duplicate quintile boundaries fail the job before any previous export is overwritten.
    """
    customers = rfm.get_segmented_customers(market.packing(JOIN_KEYS))
    # There is only one row per segment, so write a single file to preserve row order for readers.
    summary = materialize(rfm.summarize_segments(customers)).coalesce(1)
    exports = SegmentExports(
        rfm.to_output_schema(customers),
        summary,
        rfm.repeat_rate(customers),
        charts.build_segments_chart(summary),
    )

    def export_csv(name: str) -> DataFrame:
        df = getattr(exports, name)
        csv_files.write_csv(df, f"{output_dir}/{name}")
        return csv_files.read_csv(spark, f"{output_dir}/{name}", dict(df.dtypes))

    return SegmentExports(**run_concurrently(spark, export_csv, SegmentExports._fields))


def build_overview(
    results: Mapping[str, DataFrame],
    name_column: str,
    column_mappings: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Union small stored results into one table, with ``position`` numbering each result's rows in stored order."""
    combined_df = union_by_name(
        results[name].select(
            F.lit(name).alias(name_column),
            F.struct(*_STORED_ORDER_COLUMNS).alias("position"),
            *(F.col(source).alias(target) for target, source in mapping.items()),
        )
        for name, mapping in column_mappings.items()
    )
    return combined_df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(name_column).orderBy("position")),
    )


def run_business_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables, run the seven business queries, and return the main metric of every result row."""
    warehouse = store_cleaned_tables(spark, data_dir, QUESTION_TABLES)
    results = execute_warehouse_queries(
        spark, warehouse, output_dir or new_scratch_path(spark, "report")
    )
    return build_overview(results, "question", QUESTION_COLUMNS).select(
        "question", "position", "label", "orders", "figure"
    )


def run_sql_source(
    spark: SparkSession, data_dir: str, question: str = "Q3"
) -> DataFrame:
    """Write the cleaned tables and run the SQL query for one business question."""
    session = create_sql_session(
        spark, store_cleaned_tables(spark, data_dir, QUESTION_TABLES), QUESTION_TABLES
    )
    return run_script(session, business_questions())[question]


def run_chart_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables and the four sales chart datasets, and return all chart data points."""
    warehouse = store_cleaned_tables(spark, data_dir, CHART_TABLES)
    datasets = write_chart_datasets(
        spark, warehouse, output_dir or new_scratch_path(spark, "charts")
    )
    return build_overview(datasets, "chart", CHART_COLUMNS)


def run_rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables, segment and export the customers, and return the exported summary."""
    market = Marketplace.from_warehouse(
        spark, store_cleaned_tables(spark, data_dir, SEGMENT_TABLES)
    )
    return export_segments(
        spark, market, output_dir or new_scratch_path(spark, "rfm")
    ).rfm_summary


def run_rfm_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment and export the customers directly from the raw tables, and return the exported customers."""
    market = Marketplace.from_parquet(spark, data_dir)
    return export_segments(
        spark, market, output_dir or new_scratch_path(spark, "rfm")
    ).rfm_customers

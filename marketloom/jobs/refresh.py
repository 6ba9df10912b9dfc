"""Resumable end-to-end pipeline from the raw CSV extract to all reports."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.jobs import extract, load, reports
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import union_by_name
from marketloom.runtime import run_concurrently
from marketloom.schemas import CLEAN_SCHEMAS
from marketloom.sources import csv_files, files
from marketloom.sources.warehouse import Warehouse

# Stages in execution order, mapped to their output names.
STAGES = {
    "clean": tuple(CLEAN_SCHEMAS),
    "load": tuple(CLEAN_SCHEMAS),
    "rfm": ("rfm_customers", "rfm_summary"),
    "charts": tuple(reports.CHART_COLUMNS),
    "report": tuple(reports.QUESTION_COLUMNS),
}

logger = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    warehouse: Warehouse,
    *,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
    stop_after: str = "report",
    start_over: bool = False,
    compressed: bool = True,
) -> Refresh:
    """Run the clean, load, RFM, charts and report stages, and return a :class:`Refresh` for accessing the outputs.

    Stages that a previous run completed with the same input files and warehouse are skipped, unless
    ``start_over`` is set. ``file_names`` and ``single_line`` describe the CSV files, as in
    :mod:`marketloom.sources.csv_files`. The cleaned CSV part files are gzipped unless ``compressed`` is false.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    manifest = csv_files.build_extract_manifest(input_dir, file_names)
    refresh = Refresh(spark, manifest, single_line, output_dir, warehouse, compressed)
    # Read only the headers to fail fast on a missing file or column before anything is written.
    csv_files.read_manifest(spark, refresh.manifest, single_line=refresh.manifest)

    checkpoints = _StageCheckpoints(
        spark, f"{output_dir}/_progress", refresh.fingerprint()
    )
    stages = list(STAGES)
    for index, stage in enumerate(stages[: stages.index(stop_after) + 1]):
        if (
            not start_over
            and checkpoints.is_finished(stage)
            and refresh.is_intact(stage)
        ):
            logger.info("Stage %s is already finished", stage)
            continue
        # Invalidate this stage and all downstream stages until they have been rerun.
        for stale_stage in reversed(stages[index:]):
            checkpoints.mark(stale_stage, finished=False)
        logger.info("Running stage %s", stage)
        refresh.run(stage)
        checkpoints.mark(stage, finished=True)
    return refresh


@dataclass(frozen=True)
class _StageCheckpoints:
    """Per-stage checkpoint files storing the input fingerprint. A crash mid-write invalidates only that stage."""

    spark: SparkSession
    folder: str
    fingerprint: str

    def is_finished(self, stage: str) -> bool:
        return (
            files.read_control_file(self.spark, f"{self.folder}/{stage}")
            == self.fingerprint
        )

    def mark(self, stage: str, finished: bool) -> None:
        files.write_control_file(
            self.spark,
            f"{self.folder}/{stage}",
            self.fingerprint if finished else "unfinished",
        )


@dataclass(frozen=True)
class Refresh:
    """Runs the stages of a refresh and locates their outputs."""

    spark: SparkSession
    manifest: Mapping[str, str]
    single_line: Collection[str]
    output_dir: str
    warehouse: Warehouse
    compressed: bool = True

    def fingerprint(self) -> str:
        """Hash the warehouse address, the compression flag and each input file's name, size and modification time."""
        input_fingerprint = files.fingerprint(self.spark, self.manifest.values())
        return hashlib.sha256(
            f"{input_fingerprint} {self.warehouse.address} {self.compressed}".encode()
        ).hexdigest()

    def run(self, stage: str) -> None:
        """Run a stage on the stored outputs of its upstream stages."""
        spark = self.spark
        stage_dir = f"{self.output_dir}/{stage}"
        match stage:
            case "clean":
                extract.clean_extract(
                    spark, self.manifest, stage_dir, self.single_line, self.compressed
                )
            case "load":
                load.require_matching_counts(
                    load.load_warehouse(
                        spark, f"{self.output_dir}/clean", self.warehouse
                    )
                )
            case "rfm":
                reports.export_segments(
                    spark, Marketplace.from_warehouse(spark, self.warehouse), stage_dir
                )
            case "charts":
                reports.write_chart_datasets(spark, self.warehouse, stage_dir)
            case "report":
                reports.execute_warehouse_queries(spark, self.warehouse, stage_dir)

    def is_intact(self, stage: str) -> bool:
        """Check whether all outputs of a stage still exist and were fully written."""
        if stage == "load":
            return all(
                self.warehouse.holds(self.spark, table) for table in STAGES[stage]
            )
        return all(
            files.is_complete(self.spark, self._path(stage, name))
            for name in STAGES[stage]
        )

    def inventory(self, stages: Collection[str] = tuple(STAGES)) -> DataFrame:
        """Return the row count of each stored output of the given stages."""
        outputs = [(stage, name) for stage in stages for name in STAGES[stage]]
        output_dfs = run_concurrently(
            self.spark, lambda output: self._read(*output), outputs
        )
        return union_by_name(
            df.agg(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("output_name"),
                F.count("*").alias("n_rows"),
            )
            for (stage, name), df in output_dfs.items()
        )

    def _path(self, stage: str, name: str) -> str:
        stage_dir = f"{self.output_dir}/{stage}"
        return (
            csv_files.build_clean_manifest(stage_dir)[name]
            if stage == "clean"
            else f"{stage_dir}/{name}"
        )

    def _read(self, stage: str, name: str) -> DataFrame:
        if stage == "load":
            return self.warehouse.read(self.spark, name)
        if stage in ("clean", "rfm"):
            return csv_files.read_csv_text(self.spark, self._path(stage, name))
        return self.spark.read.parquet(self._path(stage, name))

"""End-to-end daily pipeline, from landed payloads to a quality-checked golden copy."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs.build import Build, build_and_check
from barsmith.jobs.ingest import ingest_all
from barsmith.jobs.setup import ensure_tables
from barsmith.operators.feeds import FEEDS, Feed
from barsmith.vendors import DEFAULT_PRIORITY


@dataclass(frozen=True)
class DailyRun:
    """Results from each stage of a daily run."""

    ingested: DataFrame
    build: Build
    findings: DataFrame


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    core_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    priority: Sequence[str] = DEFAULT_PRIORITY,
    registry: DataFrame | None = None,
    new_only: bool = False,
) -> DailyRun:
    """Create missing tables, ingest all feeds, rebuild the core tables and run quality checks.

    Set ``new_only`` if the landing directory retains old loads, to avoid appending them again.
    """
    ensure_tables(spark, raw_dir, core_dir)
    ingest_report = ingest_all(spark, landing_dir, raw_dir, feeds, registry, new_only)
    return DailyRun(ingest_report, *build_and_check(spark, raw_dir, core_dir, priority))

"""End-to-end job: from upload notifications to dashboard metrics."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgermill.operators.dashboard import build_panels
from ledgermill.plans.daily import run_daily
from ledgermill.plans.models import SUMMARY
from ledgermill.plans.quality_gate import QualityGateResult
from ledgermill.plans.routing import plan_moves
from ledgermill.plans.transform import model_table
from ledgermill.plans.warehouse import Warehouse
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.sources.stored_files import list_files, move_files
from ledgermill.sources.tables import LoadTable, Table


def run_from_uploads(
    notifications: DataFrame,
    landing_zone: str,
    raw_zone: str,
    bronze: LoadTable,
    warehouse: Warehouse,
    load_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> tuple[DataFrame, QualityGateResult]:
    """Move the exports listed in ``notifications`` to the raw zone, run the daily job, and build the dashboard.

    ``landing_zone`` is a single directory representing all buckets, on the same file system as the raw zone.
    A file stays there if it has no notification or an earlier upload with the same name is still pending.
    The job writes the ``routed_uploads`` and ``refused_messages`` tables to the warehouse, and returns the
    dashboard even if quality checks fail. It is idempotent: rerunning with the same notifications and load
    time resumes an interrupted run without loading duplicates.
    """
    spark = warehouse.spark
    moves, dead_letters = (
        Table(spark, warehouse.table_path(name))
        for name in ("routed_uploads", "refused_messages")
    )
    plan_moves(
        notifications,
        list_files(spark, landing_zone).withColumnRenamed("name", "object_name"),
        moves,
        dead_letters,
    )
    move_files(
        moves.read().selectExpr("object_name AS source", "destination AS target"),
        landing_zone,
        raw_zone,
    )
    quality_result = run_daily(
        raw_zone, bronze, warehouse, load_time, move_files=True, rules=rules
    )
    return build_panels(model_table(warehouse, SUMMARY).read()), quality_result

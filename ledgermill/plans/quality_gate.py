"""The final data quality gate: run and record all tests, and mark the run as failed if any test fails."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgermill.operators.quality import Check, format_failed_tests, run_checks
from ledgermill.plans.models import CHECKS, MODELS
from ledgermill.plans.transform import model_table
from ledgermill.plans.warehouse import Warehouse
from ledgermill.sources.tables import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityGateResult:
    """A run's stored test report and one message per failed test."""

    report: DataFrame
    failures: list[str]

    @property
    def status(self) -> str:
        return "failed" if self.failures else "passed"


def run_quality_gate(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame] | None = None,
    checks: Iterable[Check] = CHECKS,
) -> QualityGateResult:
    """Run ``checks`` on ``models`` (the stored models by default) and write ``test_report`` and ``run_status``."""
    checks = list(checks)
    if models is None:
        models = {
            name: model_table(warehouse, MODELS[name]).read()
            for name in {check.model for check in checks}
        }
    report_df = overwrite_table(
        run_checks(models, checks), warehouse.table_path("test_report")
    )
    result = QualityGateResult(report_df, format_failed_tests(report_df))
    status_df = warehouse.spark.sql(
        "SELECT :status AS status, :failed AS failed_tests, current_timestamp() AS tested_at",
        {"status": result.status, "failed": len(result.failures)},
    )
    overwrite_table(status_df, warehouse.table_path("run_status"))
    for failure in result.failures:
        log.error("test failed: %s", failure)
    return result

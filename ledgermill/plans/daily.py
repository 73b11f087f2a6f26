"""The daily pipeline: ingest, merge the ledger, archive rejects, rebuild gold and run data quality tests."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import TypeVar

from ledgermill.plans.ingestion import RawZone, ingest
from ledgermill.plans.models import MARTS, REJECTS, SILVER, Model
from ledgermill.plans.quality_gate import QualityGateResult, run_quality_gate
from ledgermill.plans.transform import model_table, run_transform
from ledgermill.plans.warehouse import Warehouse
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.sources.tables import LoadTable

log = logging.getLogger(__name__)

STAGES = ("ingest", "silver", "gold", "tests")

Result = TypeVar("Result")


def run_daily(
    input_path: str,
    bronze: LoadTable,
    warehouse: Warehouse,
    load_time: datetime,
    *,
    move_files: bool = False,
    rules: Rules = DEFAULT_RULES,
    retries: int = 1,
    stop_after: str = "tests",
) -> QualityGateResult | None:
    """Run the ``STAGES`` in order, stopping on failure, and return the quality gate result.

    The load time identifies the run. Bronze, the ledger and the archive each record their committed
    runs, so rerunning with the same load time resumes from any interruption and gives the same result
    as an uninterrupted run. A stage that raises is retried up to ``retries`` times.

    By default, files at ``input_path`` are left in place and reloaded on every run. With
    ``move_files``, the path is a ``RawZone``, whose files are loaded once and then archived.

    ``stop_after`` ends the run early, for example to inspect the ledger before gold is replaced.
    In that case the function returns ``None``.
    """
    run_id = f"daily-{load_time.astimezone(UTC):%Y%m%dT%H%M%S%f}"
    models = {}

    def load_bronze() -> None:
        # After the merge, the high-water mark would exclude any new rows with this load time.
        if model_table(warehouse, SILVER).has_write(run_id):
            log.info(
                "run %s has been merged; files that arrived since wait for the next run",
                run_id,
            )
        elif move_files:
            RawZone(input_path, bronze).ingest(load_time)
        else:
            ingest(input_path, bronze, load_time, run_id)

    def build_models(*selected_models: Model) -> None:
        models.update(
            run_transform(
                warehouse, bronze, only=selected_models, rules=rules, run_id=run_id
            )
        )

    stage_funcs = {
        "ingest": load_bronze,
        "silver": lambda: build_models(SILVER),
        "gold": lambda: build_models(REJECTS, *MARTS),
        "tests": lambda: run_quality_gate(warehouse, models),
    }
    results = {
        name: _run_with_retries(name, stage_funcs[name], retries)
        for name in STAGES[: STAGES.index(stop_after) + 1]
    }
    return results.get("tests")


def _run_with_retries(
    stage_name: str, stage_func: Callable[[], Result], retries: int
) -> Result:
    for _ in range(retries):
        try:
            return stage_func()
        except Exception:
            log.warning("stage %s failed and is tried again", stage_name, exc_info=True)
    return stage_func()

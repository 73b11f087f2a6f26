"""Transform job: build staging, the silver ledger, the reject archive and the six gold tables from bronze."""

import logging
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from ledgermill.concurrency import run_concurrently
from ledgermill.functions.amounts import is_finite, total
from ledgermill.operators.staging import stage_bronze, build_staging_sql
from ledgermill.plans.layers import reject_table, silver_table
from ledgermill.plans.models import MODELS, REJECTS, SILVER, STAGING, TIERS, Mart, Model
from ledgermill.plans.rejects import append_new_rejects, rebuild_archive
from ledgermill.plans.silver import merge_new_loads, rebuild
from ledgermill.plans.warehouse import Warehouse
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.sources.catalog import register_catalog_view
from ledgermill.sources.tables import Table, overwrite_table

log = logging.getLogger(__name__)

_TABLE_FACTORIES = {SILVER.name: silver_table, REJECTS.name: reject_table}


class TransformError(RuntimeError):
    """Raised when models fail. Their downstream models are skipped; all others are still built."""

    def __init__(self, failed: Mapping[str, Exception], skipped: list[str]) -> None:
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = dict(failed)
        self.skipped = skipped


def model_table(warehouse: Warehouse, model: Model) -> Table:
    """Return the table for a materialized model in the warehouse's target."""
    table = _open_table(
        warehouse, model.name, warehouse.table_path(model.name, model.namespace)
    )
    table.catalog_name = warehouse.catalog_name(model.name, model.namespace)
    return table


def register_staging_view(
    warehouse: Warehouse, bronze: Table | str, empty: bool = False
) -> None:
    """Register staging as a catalog view over ``bronze``, given as a table or its catalog name."""
    if warehouse.in_catalog:
        source = bronze if isinstance(bronze, str) else warehouse.catalog_name("bronze")
        if isinstance(bronze, Table):
            bronze.declare(source)
        statement = build_staging_sql(source) + (" LIMIT 0" if empty else "")
        register_catalog_view(
            warehouse.spark,
            warehouse.catalog_name(STAGING.name, STAGING.namespace),
            statement,
        )


def _open_table(warehouse: Warehouse, name: str, path: str) -> Table:
    return _TABLE_FACTORIES.get(name, Table)(warehouse.spark, path)


def run_transform(
    warehouse: Warehouse,
    bronze: Table | str | DataFrame,
    *,
    full_refresh: bool = False,
    empty: bool = False,
    only: Collection[Model] | None = None,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build the models in the warehouse's target and return their stored contents, keyed by model name.

    Args:
        bronze: A stored table, its catalog name, or a DataFrame. A DataFrame has no name that
            persists across sessions, so in that case staging is only a temporary view.
        full_refresh: Rebuild the ledger and the reject archive from all of bronze instead of incrementally.
        empty: Run with the bronze schema and zero rows to validate that every model builds.
            This would truncate the gold tables, so it requires an isolated target.
        only: Build only these models, reading their upstream dependencies from storage.
        run_id: Idempotency key. A retry with the same ID skips any merge or append it already committed.
    """
    if empty and not warehouse.target.isolated:
        raise ValueError("an empty run needs an isolated target")
    if not isinstance(bronze, DataFrame):
        register_staging_view(warehouse, bronze, empty)
        bronze = (
            warehouse.spark.table(bronze) if isinstance(bronze, str) else bronze.read()
        )
    model_dfs = {"bronze": bronze.limit(0) if empty else bronze}
    failed, skipped = {}, []
    selected_names = (
        set(MODELS) if only is None else {STAGING.name, *(model.name for model in only)}
    )
    required_names = selected_names.union(
        *(MODELS[name].reads for name in selected_names)
    )

    def run_model(model: Model) -> None:
        try:
            if model.name not in selected_names:
                model_dfs[model.name] = model_table(warehouse, model).read()
            elif all(name in model_dfs for name in model.reads):
                inputs = [model_dfs[name] for name in model.reads]
                model_dfs[model.name] = _build_model(
                    warehouse, model, inputs, full_refresh, rules, run_id
                )
                log.info("built %s", model.name)
            else:
                skipped.append(model.name)
        except Exception as error:
            log.error("model %s failed: %s", model.name, error)
            failed[model.name] = error

    for tier in TIERS:
        run_concurrently(
            warehouse.spark,
            *[
                partial(run_model, model)
                for model in tier
                if model.name in required_names
            ],
        )
    if failed:
        raise TransformError(failed, sorted(skipped)) from next(iter(failed.values()))
    return {name: model_dfs[name] for name in MODELS if name in model_dfs}


def _build_model(
    warehouse: Warehouse,
    model: Model,
    inputs: list[DataFrame],
    full_refresh: bool,
    rules: Rules,
    run_id: str | None,
) -> DataFrame:
    if model is STAGING:
        view = warehouse.view_name(model.name, model.namespace)
        stage_bronze(*inputs).createOrReplaceTempView(view)
        return warehouse.spark.table(view)
    table = model_table(warehouse, model)
    if isinstance(model, Mart):
        mart_df = model.compute(
            *inputs, **{name: getattr(rules, name) for name in model.rules}
        )
        return overwrite_table(mart_df, table.path, table.catalog_name)
    refresh_fn, incremental_fn = (
        (rebuild, merge_new_loads)
        if model is SILVER
        else (rebuild_archive, append_new_rejects)
    )
    if full_refresh:
        refresh_fn(*inputs, table, rules)
    else:
        incremental_fn(*inputs, table, rules, run_id)
    return table.read()


def build_control_aggregates(amount_column: str | None) -> list[Column]:
    """Return the ``row_count`` and ``control_total`` (sum of finite absolute amounts) aggregates for a table."""
    abs_amount = (
        when(is_finite(amount_column), F.abs(amount_column))
        if amount_column
        else lit(None).cast("double")
    )
    return [count("*").alias("row_count"), total(abs_amount).alias("control_total")]


def build_manifest(warehouse: Warehouse) -> DataFrame:
    """Return the name, namespace and control totals of every existing model, across all targets.

    The manifest reflects what is actually stored rather than a run's planned outputs, so it exposes unintended writes.
    """
    table_paths = {
        key: path for key, path in warehouse.tables().items() if key[1] in MODELS
    }
    model_dfs = {
        key: _open_table(warehouse, key[1], path).read()
        for key, path in table_paths.items()
    }
    model_dfs |= {
        key: warehouse.spark.table(view) for key, view in warehouse.views().items()
    }
    summary_dfs = [
        df.agg(
            lit(name).alias("model"),
            lit(namespace).alias("namespace"),
            *build_control_aggregates(MODELS[name].amount_column),
        )
        for (namespace, name), df in model_dfs.items()
    ]
    return reduce(DataFrame.union, summary_dfs)

"""The staging view, which maps bronze columns to their business names without filtering rows."""

from pyspark.sql import Column, DataFrame

from ledgermill.functions.amounts import is_finite
from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import parse_month_sql
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    AUDIT,
    BUSINESS_AREA,
    COMPANY,
    COST_CENTER,
    LEDGER_KEY,
    MONTH,
    NO_COST_CENTER,
    PERIOD_TYPE,
    PHASE,
    PROFIT_CENTER,
    STAGED_SCHEMA,
)

# Bronze-to-staging column mapping, written in SQL so that a catalog view can reuse it.
_DERIVED_COLUMN_EXPRS = {
    MONTH: parse_month_sql("raw_month"),
    "_raw_month": "raw_month",
    COST_CENTER: f"if(raw_entity_org = raw_profit_center, '{NO_COST_CENTER}', raw_entity_org)",
    PROFIT_CENTER: "raw_profit_center",
    BUSINESS_AREA: "raw_business_area",
    COMPANY: "raw_company",
    ACCOUNT: "raw_account",
    PERIOD_TYPE: "raw_period_type",
    PHASE: "raw_phase",
    AUDIT: "raw_audit_tracking",
    AMOUNT: "raw_value",
}
_STAGED_COLUMNS = [
    f"{_DERIVED_COLUMN_EXPRS.get(name, name)} AS {name}" for name in STAGED_SCHEMA.names
]


def stage_bronze(bronze: DataFrame) -> DataFrame:
    """Map each bronze row to the staging schema. Supports batch and streaming input.

    The month is parsed to a date, or null if malformed. Exports repeat the profit centre when there is
    no cost centre, so a matching cost centre is replaced with ``NCC``; two nulls do not count as a match.
    """
    return bronze.selectExpr(*_STAGED_COLUMNS)


def build_staging_sql(bronze_table_name: str) -> str:
    """Build the SQL equivalent of ``stage_bronze`` for a bronze catalog table."""
    return f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {bronze_table_name}"


def has_complete_key() -> Column:
    """True for a staged row with no null in its ledger key."""
    return all_not_null(LEDGER_KEY)


def is_valid_row() -> Column:
    """True for a staged row with a complete key and a finite amount."""
    return has_complete_key() & is_finite(AMOUNT)

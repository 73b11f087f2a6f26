"""Data quality queries for the code columns in bronze and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analysis import codes
from ledgermill.analysis.organisation import group_profit_centers
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import read_bronze, read_ledger, read_staged
from ledgermill.schema import RAW_TEXT_COLUMNS
from ledgermill.sources.inputs import Inputs


def bronze_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the nine text columns of each load to detect source format changes."""
    return codes.profile_columns(read_bronze(spark, inputs))


BRONZE_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT _ingested_at, column_name, code, count(code) OVER (PARTITION BY _ingested_at, column_name, code) AS copies
    FROM budget_bronze UNPIVOT INCLUDE NULLS (code FOR column_name IN ({", ".join(RAW_TEXT_COLUMNS)}))
)
SELECT _ingested_at, column_name, count(*) - count(code) AS null_rows,
       count(*) FILTER (regexp_full_match(code, ' *')) AS blank_rows,
       count(*) FILTER (NOT regexp_full_match(code, ' *') AND (code LIKE ' %' OR code LIKE '% ')) AS padded_rows,
       count(DISTINCT code) AS distinct_values, max(length(code))::INT AS max_length,
       first(code ORDER BY copies DESC, code) AS top_value, max(copies) AS top_rows
FROM cells GROUP BY _ingested_at, column_name
"""


def code_spelling_variants(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find code variants that split totals because they differ in leading zeros, case or surrounding spaces."""
    return codes.find_spelling_variants(read_ledger(spark, inputs))


CODE_SPELLING_VARIANTS_SQL = f"""
SELECT column_name, spelling, first(spelling) OVER commonest AS usual_spelling, nb_lignes,
       first(nb_lignes) OVER commonest AS usual_rows
FROM (
    SELECT column_name, spelling, count(*) AS nb_lignes
    FROM budget_ledger UNPIVOT (spelling FOR column_name IN ({sql.LINE})) GROUP BY ALL
)
WINDOW commonest AS (PARTITION BY column_name, lower(ltrim(trim(spelling, ' '), '0')) ORDER BY nb_lignes DESC, spelling)
QUALIFY spelling <> usual_spelling
"""


def unseen_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find codes that appear in bronze but not in the ledger."""
    return codes.find_new_codes(read_staged(spark, inputs), read_ledger(spark, inputs))


UNSEEN_CODES_SQL = f"""
SELECT column_name, code, count(*) AS nb_lignes, count(DISTINCT _source_file) AS nb_files,
       min(_ingested_at) AS first_load
FROM (FROM {sql.STAGED} UNPIVOT (code FOR column_name IN ({sql.LINE})))
ANTI JOIN (FROM budget_ledger UNPIVOT (code FOR column_name IN ({sql.LINE}))) USING (column_name, code)
GROUP BY ALL
"""


def reject_repair_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest values for the missing company or business area of rejected rows."""
    return codes.suggest_missing_codes(
        read_staged(spark, inputs), read_ledger(spark, inputs)
    )


REJECT_REPAIR_CANDIDATES_SQL = f"""
WITH missing AS (
    SELECT profit_center_key, column_name, count(*) AS missing_rows
    FROM {sql.STAGED} UNPIVOT INCLUDE NULLS (code FOR column_name IN (company_key, business_area_key))
    WHERE code IS NULL AND profit_center_key IS NOT NULL GROUP BY ALL
),
known AS (
    SELECT profit_center_key, column_name, code, count(*) AS n
    FROM budget_ledger UNPIVOT (code FOR column_name IN (company_key, business_area_key)) GROUP BY ALL
)
SELECT missing.*, first(code ORDER BY n DESC, code) AS proposed_code, max(n) / sum(n) AS confidence
FROM missing LEFT JOIN known USING (profit_center_key, column_name) GROUP BY ALL
"""


def org_unit_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group profit centres into connected components linked by shared cost centres."""
    return group_profit_centers(read_ledger(spark, inputs))


ORG_UNIT_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT cost_center_key, profit_center_key FROM budget_ledger WHERE cost_center_key <> 'NCC'
),
reach(profit_center_key, other) AS (
    SELECT DISTINCT profit_center_key, profit_center_key FROM budget_ledger
    UNION
    SELECT reach.profit_center_key, far.profit_center_key
    FROM reach JOIN uses near ON near.profit_center_key = reach.other JOIN uses far USING (cost_center_key)
),
members AS (SELECT profit_center_key, min(other) AS group_key FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_key, count(DISTINCT profit_center_key) AS group_size, count(DISTINCT company_key) AS group_companies
    FROM members JOIN budget_ledger USING (profit_center_key) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_key)
"""

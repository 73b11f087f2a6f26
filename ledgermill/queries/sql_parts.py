"""Shared SQL fragments. Each relation is a parenthesized subquery."""

from ledgermill.schema import BUDGET_LINE, LEDGER_COLUMNS, LEDGER_KEY

KEY = ", ".join(LEDGER_KEY)
LINE = ", ".join(BUDGET_LINE)
COLUMNS = ", ".join(LEDGER_COLUMNS)
HAS_COMPLETE_KEY = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in LEDGER_KEY) + ")"
)

STAGED = """(
    SELECT CASE WHEN regexp_full_match(raw_month, '[0-9]{4}(0[1-9]|1[0-2])') AND raw_month >= '0001'
                THEN make_date(raw_month[1:4]::INT, raw_month[5:6]::INT, 1) END AS month_start_date,
           raw_month AS _raw_month,
           if(raw_entity_org = raw_profit_center, 'NCC', raw_entity_org) AS cost_center_key,
           raw_profit_center AS profit_center_key, raw_business_area AS business_area_key,
           raw_company AS company_key, raw_account AS accounting_account_key,
           raw_period_type AS period_type_code, raw_phase AS phase_code,
           raw_audit_tracking AS audit_tracking_code, raw_value AS indicator_value, _ingested_at, _source_file
    FROM budget_bronze
)"""
COMPLETE_KEY_ROWS = f"(FROM {STAGED} WHERE {HAS_COMPLETE_KEY})"
VALID_ROWS = (
    f"(SELECT {COLUMNS} FROM {COMPLETE_KEY_ROWS} WHERE isfinite(indicator_value))"
)
LEDGER = f"(SELECT {COLUMNS} FROM budget_ledger)"
LEDGER_WATERMARK = "(SELECT coalesce(max(_ingested_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM budget_ledger)"


def exact_sum_sql(amount_expr: str) -> str:
    """Return a decimal sum expression, avoiding float error in totals that are ranked or compared with zero."""
    return f"sum(({amount_expr})::DECIMAL(38, 6))::DOUBLE"


def outlier_threshold_sql(relation: str) -> str:
    return f"""(
        SELECT avg(size) + 10 * stddev_samp(size)
        FROM (SELECT abs(indicator_value) AS size FROM {relation}) WHERE isfinite(size)
    )"""


def inliers_sql(relation: str) -> str:
    return f"(FROM {relation} WHERE abs(indicator_value) <= {outlier_threshold_sql(relation)})"


def latest_per_key_sql(relation: str) -> str:
    return f"""(
        SELECT DISTINCT ON ({KEY}) {COLUMNS} FROM {relation}
        ORDER BY _ingested_at DESC, _source_file DESC, indicator_value DESC, period_type_code DESC NULLS LAST
    )"""


def deduplicate_per_load_sql(relation: str) -> str:
    return f"(SELECT DISTINCT ON ({KEY}, _ingested_at) * FROM {relation} ORDER BY _source_file DESC, indicator_value DESC)"


def upsert_sql(relation: str) -> str:
    return f"(FROM {relation} UNION ALL SELECT l.* FROM {LEDGER} l ANTI JOIN {relation} USING ({KEY}))"


def rejection_reasons_sql(
    relation: str, threshold: str, reject_missing_amount: bool = False
) -> str:
    return f"""(
        SELECT *, list_filter([
            if(month_start_date IS NULL, 'monthStartDate manquant/format invalide', NULL),
            if(cost_center_key IS NULL, 'costCenterKey manquant', NULL),
            if(profit_center_key IS NULL, 'profitCenterKey manquant', NULL),
            if(business_area_key IS NULL, 'businessAreaKey manquant', NULL),
            if(company_key IS NULL, 'companyKey manquant', NULL),
            if(accounting_account_key IS NULL, 'accountingAccountKey manquant', NULL),
            if(phase_code IS NULL, 'phaseCode manquant', NULL),
            if(audit_tracking_code IS NULL, 'auditTrackingCode manquant', NULL),
            if(isfinite(indicator_value) AND abs(indicator_value) > {threshold},
               'valeur aberrante (>10 écarts-types)', NULL),
            if(NOT isfinite(indicator_value), 'valeur non finie', NULL),
            if({reject_missing_amount} AND indicator_value IS NULL, 'valeur manquante', NULL)
        ], lambda label: label IS NOT NULL) AS reasons
        FROM {relation}
    )"""


def rejected_rows_sql(
    relation: str, threshold: str | None = None, reject_missing_amount: bool = False
) -> str:
    return f"""(
        SELECT * EXCLUDE (reasons), array_to_string(reasons, ', ') AS rejection_reason
        FROM {rejection_reasons_sql(relation, threshold or outlier_threshold_sql(relation), reject_missing_amount)} WHERE len(reasons) > 0
    )"""


def summary_sql(relation: str) -> str:
    return f"""(
        SELECT month_start_date, company_key, business_area_key, phase_code, count(*) AS nb_lignes,
               fsum(indicator_value) AS total_indicator_value, favg(indicator_value) AS avg_indicator_value
        FROM {relation} GROUP BY ALL
    )"""


def replay_loads_sql(initial_watermark: str) -> str:
    """Return SQL for the rows retained by one merge per load, each starting from the previous merge's watermark."""
    return f"""(
        WITH RECURSIVE usable AS MATERIALIZED {VALID_ROWS},
        loads AS (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT _ingested_at AS t FROM usable)),
        marks AS (SELECT t AS mark FROM loads UNION SELECT {initial_watermark}),
        batches AS (
            SELECT mark, t, n, avg(abs(indicator_value)) + 10 * stddev_samp(abs(indicator_value)) AS bound
            FROM marks JOIN usable ON _ingested_at > mark JOIN loads ON _ingested_at <= t GROUP BY ALL
        ),
        kept AS (
            FROM batches JOIN usable ON _ingested_at > mark AND _ingested_at <= t AND abs(indicator_value) <= bound
        ),
        moves AS MATERIALIZED (SELECT mark, n, max(_ingested_at) AS new_mark FROM kept GROUP BY ALL),
        runs(n, mark) AS (
            SELECT 1::BIGINT, {initial_watermark}
            UNION ALL
            SELECT n + 1, coalesce(new_mark, mark) FROM runs JOIN loads USING (n) LEFT JOIN moves USING (n, mark)
        )
        SELECT {COLUMNS} FROM kept JOIN runs USING (n, mark)
    )"""


SILVER_THRESHOLD = outlier_threshold_sql(VALID_ROWS)
INLIERS = inliers_sql(VALID_ROWS)
SILVER = latest_per_key_sql(INLIERS)
REJECTS = rejected_rows_sql(STAGED)
NEXT_MERGE = latest_per_key_sql(
    inliers_sql(f"(FROM {VALID_ROWS} WHERE _ingested_at > {LEDGER_WATERMARK})")
)
MERGED = upsert_sql(NEXT_MERGE)

DELIVERIES = """(
    WITH decoded AS (
        SELECT *, coalesce(attributes['bucketId'], '') = '' OR coalesce(attributes['objectId'], '') = '' AS needs_body,
               try(decode(from_base64(data_b64))) AS body_text
        FROM storage_notifications
    ),
    parsed AS (SELECT *, if(try(json_type(body_text)) = 'OBJECT', body_text, NULL) AS body FROM decoded),
    named AS (
        SELECT *,
               CASE WHEN NOT needs_body THEN attributes['bucketId']
                    WHEN json_type(body, '$.bucket') = 'VARCHAR' THEN body ->> '$.bucket' END AS bucket,
               CASE WHEN NOT needs_body THEN attributes['objectId']
                    WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS name
        FROM parsed
    )
    SELECT message_id, publish_time,
           if(bucket <> '' AND name <> '', bucket, NULL) AS bucket_name,
           if(bucket <> '' AND name <> '', name, NULL) AS object_name,
           CASE WHEN needs_body AND coalesce(data_b64, '') = '' THEN 'no_data'
                WHEN needs_body AND body IS NULL THEN 'decode_failed'
                WHEN coalesce(bucket, '') = '' OR coalesce(name, '') = '' THEN 'missing_identity'
                WHEN name LIKE '%/' OR name LIKE '%.keep' THEN 'ignored'
                WHEN lower(name) NOT LIKE '%.csv' THEN 'rejected'
                ELSE 'accepted' END AS decision
    FROM named
)"""
MESSAGES = f"(SELECT DISTINCT * FROM {DELIVERIES})"

EXPORT_FIELDS = r"""(
    WITH decoded AS (
        SELECT *, array_to_string(
            list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
        ) AS line_text
        FROM export_lines
    ),
    split AS (
        SELECT *, regexp_extract_all(chr(9) || line_text, '\t("[^"]*"?|[^\t]*)', 1) AS written
        FROM decoded WHERE regexp_matches(line_text, '[^ \t]')
    )
    SELECT *, list_transform(written, lambda f: nullif(regexp_replace(f, '^"([^"]*)"?$', '\1'), '')) AS fields
    FROM split
)"""
NUMBER_PATTERN = (
    r"' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *'"
)

"""Column names, keys and declared schemas of every layer."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONTH = "month_start_date"
COST_CENTER = "cost_center_key"
PROFIT_CENTER = "profit_center_key"
BUSINESS_AREA = "business_area_key"
COMPANY = "company_key"
ACCOUNT = "accounting_account_key"
PERIOD_TYPE = "period_type_code"
PHASE = "phase_code"
AUDIT = "audit_tracking_code"
AMOUNT = "indicator_value"
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
YEAR = "budget_year"

# Budgets are planned monthly, so the ledger grain is one row per budget line and month.
# The period type is a non-key attribute.
BUDGET_LINE = (
    COST_CENTER,
    PROFIT_CENTER,
    BUSINESS_AREA,
    COMPANY,
    ACCOUNT,
    PHASE,
    AUDIT,
)
LEDGER_KEY = (MONTH, *BUDGET_LINE)

# Within each month, the stored ledger is sorted by commonly filtered columns.
LEDGER_CLUSTERING = (COMPANY, PROFIT_CENTER)

# Placeholder cost center for amounts booked directly to a profit center.
NO_COST_CENTER = "NCC"

# The text fields of an export line, in file order. The amount follows as the tenth field.
RAW_TEXT_COLUMNS = (
    "raw_month",
    "raw_entity_org",
    "raw_profit_center",
    "raw_business_area",
    "raw_company",
    "raw_account",
    "raw_period_type",
    "raw_phase",
    "raw_audit_tracking",
)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_LINEAGE_FIELDS = _make_fields(TimestampType(), INGESTED_AT) + _make_fields(
    StringType(), SOURCE_FILE
)
_BUDGET_FIELDS = (
    _make_fields(
        StringType(),
        COST_CENTER,
        PROFIT_CENTER,
        BUSINESS_AREA,
        COMPANY,
        ACCOUNT,
        PERIOD_TYPE,
        PHASE,
        AUDIT,
    )
    + _make_fields(DoubleType(), AMOUNT)
    + _LINEAGE_FIELDS
)

EXPORT_SCHEMA = StructType(
    _make_fields(StringType(), *RAW_TEXT_COLUMNS)
    + _make_fields(DoubleType(), "raw_value")
)
BRONZE_SCHEMA = StructType(
    EXPORT_SCHEMA.fields
    + _LINEAGE_FIELDS
    + _make_fields(StringType(), "_ingestion_job")
)
STAGED_SCHEMA = StructType(
    _make_fields(DateType(), MONTH)
    + _make_fields(StringType(), "_raw_month")
    + _BUDGET_FIELDS
)
SILVER_SCHEMA = StructType(
    _make_fields(DateType(), MONTH)
    + _BUDGET_FIELDS
    + _make_fields(TimestampType(), "_silver_processed_at")
)
REJECT_SCHEMA = StructType(
    STAGED_SCHEMA.fields
    + _make_fields(StringType(), "rejection_reason")
    + _make_fields(TimestampType(), "_rejected_at")
)

EXPORT_LINE_SCHEMA = StructType(
    _make_fields(StringType(), "file_name")
    + _make_fields(LongType(), "line_no")
    + _make_fields(BinaryType(), "line_bytes")
)
NOTIFICATION_SCHEMA = StructType(
    _make_fields(LongType(), "message_id")
    + _make_fields(TimestampType(), "publish_time")
    + _make_fields(MapType(StringType(), StringType()), "attributes")
    + _make_fields(StringType(), "data_b64")
)
LISTING_SCHEMA = StructType(
    _make_fields(StringType(), "bucket_name", "object_name")
    + _make_fields(LongType(), "size_bytes")
    + _make_fields(TimestampType(), "updated_at")
)

# All silver columns except the processing timestamp.
LEDGER_COLUMNS = tuple(SILVER_SCHEMA.fieldNames()[:-1])

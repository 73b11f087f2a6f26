"""Remove duplicate deliveries that were reloaded only because their file remained in ``pending/``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from ledgermill.operators.fingerprints import multiset_fingerprint
from ledgermill.operators.joins import LookupTable
from ledgermill.schema import EXPORT_SCHEMA, SOURCE_FILE, INGESTED_AT
from ledgermill.sources.tables import AppendTable


def flag_duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Return one row per file and load, with ``is_repeat`` set if the file's previous load had the same rows."""
    file_window = Window.partitionBy(SOURCE_FILE).orderBy(INGESTED_AT)
    fingerprint = col("content")
    deliveries_df = bronze.groupBy(SOURCE_FILE, INGESTED_AT).agg(
        multiset_fingerprint(EXPORT_SCHEMA.fieldNames()).alias("content")
    )
    return deliveries_df.select(
        SOURCE_FILE,
        INGESTED_AT,
        fingerprint["rows"].alias("nb_lignes"),
        lag(INGESTED_AT).over(file_window).alias("previous_load"),
        fingerprint.eqNullSafe(lag(fingerprint).over(file_window)).alias("is_repeat"),
    )


def drop_duplicate_deliveries(
    bronze: DataFrame, target_table: AppendTable
) -> DataFrame:
    """Write bronze to ``target_table`` without duplicate deliveries, and return every delivery with ``rows_kept``."""
    delivery_lookup = LookupTable(
        flag_duplicate_deliveries(bronze), [SOURCE_FILE, INGESTED_AT]
    )
    target_table.replace(
        delivery_lookup.join_to(bronze).filter("NOT is_repeat").select(*bronze.columns)
    )
    return delivery_lookup.table.withColumn(
        "rows_kept", expr("if(is_repeat, 0, nb_lignes)")
    )

"""Run all five monitoring streams as a single application."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.staging import stage_bronze
from ledgermill.streaming import loads, overdue, uploads
from ledgermill.streaming.runner import StreamRun


def start_monitors(
    bronze_df: DataFrame, notifications_df: DataFrame, output_dir: str, run: StreamRun
) -> list[StreamingQuery]:
    """Start the monitors on both streams. Each has its own checkpoint and a table named after it in ``output_dir``."""
    spark = bronze_df.sparkSession
    return [
        loads.monitor_load_quality(
            stage_bronze(bronze_df),
            loads.load_quality_table(spark, f"{output_dir}/load_quality"),
            run.part("load_quality"),
        ),
        loads.monitor_revisions(
            stage_bronze(bronze_df),
            loads.last_two_loads_table(spark, f"{output_dir}/last_two_loads"),
            loads.alert_table(spark, f"{output_dir}/revision_alerts"),
            run.part("revision_alerts"),
        ),
        uploads.count_hourly_arrivals(
            notifications_df,
            uploads.hourly_table(spark, f"{output_dir}/hourly_arrivals"),
            run.part("hourly_arrivals"),
        ),
        uploads.track_upload_sessions(
            notifications_df,
            uploads.upload_table(spark, f"{output_dir}/uploads"),
            uploads.session_table(spark, f"{output_dir}/upload_sessions"),
            run.part("upload_sessions"),
        ),
        overdue.track_overdue_files(
            notifications_df,
            bronze_df,
            overdue.delivery_table(spark, f"{output_dir}/deliveries"),
            overdue.status_table(spark, f"{output_dir}/overdue_files"),
            run.part("overdue_files"),
        ),
    ]

"""Builders for synthetic test data. Each row builder returns a default row with the given fields overridden."""

import base64
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.operators.staging import stage_bronze
from ledgermill.schema import BRONZE_SCHEMA, EXPORT_SCHEMA, SILVER_SCHEMA
from ledgermill.sources.inputs import INPUT_SCHEMAS

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, number, 1) for number in range(1, 5))

_DEFAULT_CODES = {
    "cost_center": "C1",
    "profit_center": "P1",
    "area": "0635",
    "company": "0001",
    "account": "600",
    "period_type": "MTH",
    "phase": "BUD",
    "audit": "A0",
}


def day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after 2026-01-01."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=number)


def _make_codes(overrides: dict) -> list:
    assert overrides.keys() <= _DEFAULT_CODES.keys(), overrides
    return list({**_DEFAULT_CODES, **overrides}.values())


def bronze_row(
    amount=10.0, *, month="202601", load=1, file="pending/plan.csv", **codes
) -> dict:
    return dict(
        zip(
            BRONZE_SCHEMA.fieldNames(),
            [month, *_make_codes(codes), amount, day(load), file, "test"],
        )
    )


def make_ledger_row(
    amount=10.0, *, month=JANUARY, load=0, file="pending/old.csv", **codes
) -> dict:
    return dict(
        zip(
            SILVER_SCHEMA.fieldNames(),
            [month, *_make_codes(codes), amount, day(load), file, day(load)],
        )
    )


def make_baseline_rows(count: int = 200, **fields) -> list[dict]:
    """Build bronze rows with distinct accounts. Detecting an outlier requires more than 101 rows."""
    return [
        bronze_row(100.0 + i % 7, account=f"ordinary{i}", **fields)
        for i in range(count)
    ]


def make_export_line(amount="10", **fields) -> str:
    row = bronze_row(amount, **fields)
    return "\t".join(row[name] for name in EXPORT_SCHEMA.fieldNames())


def encoded(body: dict | str | bytes) -> str:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def notification(
    message_id: int, name=None, *, bucket="landing", at=None, body=None
) -> dict:
    attributes = None if name is None else {"bucketId": bucket, "objectId": name}
    return {
        "message_id": message_id,
        "publish_time": at or day(0),
        "attributes": attributes,
        "data_b64": body,
    }


def listed(name: str, bucket: str = "landing") -> dict:
    return {
        "bucket_name": bucket,
        "object_name": name,
        "size_bytes": len(name),
        "updated_at": day(0),
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_bronze(make_df(spark, rows, BRONZE_SCHEMA))


def make_ledger_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, SILVER_SCHEMA)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_export(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode("iso-8859-1"))

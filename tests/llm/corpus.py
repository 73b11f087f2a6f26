"""Small synthetic test corpora and pure-Python reference implementations of operator logic."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages. Some are shared so that individual words can be ambiguous.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "na", "re", "so", "pi"],
    "bb": ["sch", "ung", "ber", "ein", "na", "re", "ü", "ck"],
    "cc": ["жи", "ло", "ка", "ны", "ст", "ве", "ро", "мо"],
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], schema: str
) -> None:
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def find_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

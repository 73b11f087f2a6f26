"""Test each stage of the corpus pipeline on synthetic documents."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

import corpus_pipeline
from ledgermill.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_records, values
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, table, write_table

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

PASSAGE = "kalo mitu\nsopi loka\ntumi kaso"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang, f"src{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    long_text = generate_text(rng, 30_000)
    edge_cases = [
        (100, None, "aa", "src0"),
        (101, "", "aa", "src0"),
        (102, "404 ...", None, None),
        (110, f"{generate_text(rng, 50)}\n{PASSAGE}", "aa", "src1"),
        (111, f"{PASSAGE}\nmika tulo", "aa", "src1"),
        (112, PASSAGE, "aa", "src1"),
        (120, long_text, "aa", "src2"),
        (121, f"{long_text} kalo", "aa", "src2"),
        (130, generate_text(rng, 40, "bb"), None, None),
        (None, generate_text(rng, 40), "aa", "src0"),
    ]
    return [(*row, None) for row in [*clean_rows, clean_rows[0], *edge_cases]]


@pytest.fixture(scope="module")
def after(spark, rows):
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_df = docs.selectExpr(
            "*", "1 AS score", "2 AS row", "3 AS epoch", "4 AS n_tokens", "5 AS node"
        )
        docs = stage_outputs[name] = materialize(
            stage(spark, conflicting_df, "unused"), name
        )
    return stage_outputs


def test_each_filter_drops_only_expected_documents(after):
    clean_ids = list(range(30))
    assert values(after["language_id"], "doc_id") == [
        None,
        0,
        *clean_ids,
        110,
        111,
        112,
        120,
        121,
        130,
    ]
    assert values(after["line_dedup"], "doc_id") == [
        None,
        0,
        *clean_ids,
        110,
        111,
        120,
        121,
        130,
    ]
    assert values(after["simhash_near_dedup"], "doc_id") == [
        None,
        *clean_ids,
        110,
        111,
        120,
        130,
    ]


def test_intermediate_stages_preserve_schema_and_update_values(after):
    *intermediate_dfs, _ = after.values()
    assert all(
        docs.schema == StructType.fromDDL(DOCUMENT_SCHEMA) for docs in intermediate_dfs
    )
    docs = {doc["doc_id"]: doc for doc in collect_records(after["simhash_near_dedup"])}
    assert (docs[111]["text"], docs[111]["n_chars"], docs[130]["lang"]) == (
        "mika tulo",
        9,
        "bb",
    )
    assert docs[110]["text"].endswith(PASSAGE)


def test_encodes_every_mixed_row(after):
    ids = values(after["source_mixing"], "doc_id")
    assert max(map(ids.count, ids)) == 2 and set(ids) <= set(
        values(after["simhash_near_dedup"], "doc_id")
    )
    assert (
        values(
            after["bpe_encoding"].filter("n_tokens = size(token_ids) AND n_tokens > 0"),
            "doc_id",
        )
        == ids
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENT_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_deduplication_is_unaffected_by_task_retries(spark, after):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = after["line_dedup"]
    result_df = corpus_pipeline.deduplicate_documents(
        spark, docs.mapInArrow(fail_first_attempt, docs.schema), "unused"
    )
    assert_same_rows(result_df, after["simhash_near_dedup"])

"""Test the corpus queries on the sample tables against SQL, the tokenizers library and held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgermill.llm import queries, recipe
from tests.comparison import assert_same_rows, collect_records, values
from tests.llm.corpus import read_table_rows
from tests.llm.test_simhash import reference_simhash_groups


@pytest.fixture(scope="module")
def documents(small_dir):
    return sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


@pytest.fixture
def library(tokenizer_dir):
    return lambda name: Tokenizer.from_file(str(tokenizer_dir / name))


def checksum(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "documents_without_repeated_lines"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = pa.table(
            connection.sql(getattr(queries, f"{name.upper()}_SQL")).arrow()
        )
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    actual = values(
        queries.document_languages(spark, medium_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in actual] == [
        n for n in sorted(labels) if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    assert sum(labels[doc_id] == lang for doc_id, lang in actual) >= 0.97 * len(actual)


def test_mixed_documents_match_domain_weights(spark, medium_dir):
    tokens = dict(
        queries.mixed_documents(spark, medium_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    percentages = {
        domain: 100 * count / sum(tokens.values()) for domain, count in tokens.items()
    }
    assert percentages == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=2)


def test_encoded_document_checksums_match_reference_tokenizer(
    spark, small_dir, documents, library
):
    tokenizer = library(recipe.ENCODING_TOKENIZER)
    expected = []
    for doc in documents:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                checksum(" ".join(map(str, ids))),
                checksum(decoded),
            )
        )
    result_df = queries.encoded_documents(spark, small_dir)
    assert (
        values(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_token_counts_match_reference_tokenizer(spark, small_dir, documents, library):
    counts = map(
        len,
        library(recipe.COUNTING_TOKENIZER).encode_batch(
            [doc["text"] for doc in documents]
        ),
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc, n in zip(documents, counts)
    ]
    result_df = queries.document_token_counts(spark, small_dir)
    assert values(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_near_duplicate_documents_match_brute_force(spark, small_dir, documents):
    expected = reference_simhash_groups(
        [(doc["doc_id"], doc["text"]) for doc in documents]
    )
    actual = values(
        queries.near_duplicate_documents(spark, small_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in expected
    ]


def test_sharding_uses_all_shards_and_colocates_identical_texts(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(medium_dir, "documents")
    }
    rows = collect_records(queries.document_shards(spark, medium_dir))
    shard_bytes = Counter()
    group_bytes = Counter()
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shard_bytes[row["shard"]] += row["size"]
        group_bytes[text, row["shard"]] += row["size"]
    assert len(rows) == len(texts) and len(group_bytes) == len(set(texts.values()))
    assert sorted(shard_bytes) == list(range(40))
    assert max(shard_bytes.values()) < shard_bytes.total() / 40 + max(
        group_bytes.values()
    )

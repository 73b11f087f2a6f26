"""Test line deduplication against a sequential sliding-window reference implementation."""

import random

import pytest

from ledgermill.llm.line_dedup import remove_repeated_lines
from tests.comparison import collect_records, values
from tests.llm.corpus import table


def deduplicate_sequentially(rows, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            if (window := tuple(lines[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return results


def run_line_dedup(docs, **options):
    return values(
        remove_repeated_lines(docs, **options), "doc_id", "text", "n_removed_lines"
    )


@pytest.mark.parametrize("size", [1, 3])
def test_removes_later_occurrences_regardless_of_row_order(spark, size):
    rng = random.Random(size)
    ids = rng.sample(range(999), 200)
    rows = [
        (doc_id, "\n".join(rng.choices("abcdefghi", k=rng.randint(1, 15))))
        for doc_id in ids
    ]
    assert run_line_dedup(
        table(spark, rows).repartition(5), window_lines=size
    ) == deduplicate_sequentially(rows, size)


def test_removes_shared_boilerplate_and_duplicates_at_end_of_long_document(spark):
    rows = [(n, f"own {n}\nall\nrights\nreserved") for n in range(3000)]
    rows.append((5000, "\n".join(str(n % 59_990) for n in range(60_000))))
    assert run_line_dedup(table(spark, rows)) == deduplicate_sequentially(rows, 3)


def test_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    docs = table(
        spark, [(1, "a\nb\nc\n\n\n\n"), (2, "new\n\n  a\r\n\nb\t\nc\n\n\n\nend\n")]
    )
    first, second = collect_records(remove_repeated_lines(docs).orderBy("doc_id"))
    assert (first["text"], first["removed_spans"]) == ("a\nb\nc\n\n\n\n", [])
    assert (second["text"], second["removed_spans"]) == (
        "new\n\n\n\n\nend\n",
        [{"first_line": 2, "last_line": 5}],
    )


def test_preserves_null_empty_and_short_texts_and_orders_null_ids_last(spark):
    rows = [(1, None), (2, ""), (3, "a\nb"), (4, "a\nb"), (9, "x\ny\nz")]
    assert run_line_dedup(table(spark, [(None, "x\ny\nz"), *rows])) == [
        (None, "", 3),
        *[(*row, 0) for row in rows],
    ]
    assert run_line_dedup(table(spark, [])) == []


def test_identifies_documents_by_id_and_text(spark):
    assert (
        run_line_dedup(table(spark, [(1, "a\nb\nc")] * 40)) == [(1, "a\nb\nc", 0)] * 40
    )
    assert sorted(
        row[2]
        for row in run_line_dedup(table(spark, [(1, "p\na\nb\nc"), (1, "q\na\nb\nc")]))
    ) == [0, 3]


def test_preserves_extra_columns_and_replaces_conflicting_columns(spark):
    docs = table(
        spark, [("k1", "a\nb\nc"), ("k2", "a\nb\nc")], "key string, body string"
    )
    docs = docs.selectExpr(
        "*", "1 AS doc", "2 AS row", "map(1, 2) AS spans", "'x' AS n_removed_lines"
    )
    result_df = remove_repeated_lines(docs, id_column="key", text_column="body")
    assert result_df.columns == [*docs.columns, "removed_spans"]
    assert values(result_df, "key", "body", "doc", "n_removed_lines") == [
        ("k1", "a\nb\nc", 1, 0),
        ("k2", "", 1, 3),
    ]

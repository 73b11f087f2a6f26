"""Test SimHash fingerprints and groups against a plain Python reference implementation."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgermill.llm import simhash
from ledgermill.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    group_by_simhash,
)
from tests.comparison import values
from tests.llm.corpus import find_component_ids, generate_text, table


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash_groups(rows):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = find_component_ids(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if distance(hashes[a], hashes[b]) <= 3
        ],
    )
    return sorted((doc_id, hashes[doc_id], roots[doc_id]) for doc_id in hashes)


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, 400) for _ in range(15)]
    edited = [
        f"{text} {generate_text(rng, n_words)}"
        for text in originals
        for n_words in (0, 1, 3, 8, 300)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\x0btwo",
        "É é É",
        "é é é",
        "a\xa0b c\x1cd",
        "x x x x x",
    ]
    rows = list(enumerate(originals + edited + edge_cases))
    expected = reference_simhash_groups(rows)
    assert (
        values(
            group_by_simhash(table(spark, rows)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize("size", [1, 3, 5])
def test_blockwise_fingerprint_matches_full_text_fingerprint(monkeypatch, size):
    monkeypatch.setattr(simhash, "_TEXT_BLOCK_BYTES", 7)
    for n_words in (1, 2, 3, 4, 6, 200):
        for text in (
            generate_text(random.Random(n_words), n_words) + suffix
            for suffix in ("", " " * 30)
        ):
            assert simhash._simhash(text.encode(), size) == reference_simhash(
                text, size
            )


@pytest.mark.parametrize(
    ("claimed_count", "radius", "tile_rows"),
    [(1, 3, 25), (10**5, 5, 100), (10**13, 3, 1000)],
)
def test_hamming_edges_preserve_components_regardless_of_tiling(
    spark, claimed_count, radius, tile_rows
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1]
    for _ in range(300):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    nodes = set(map(signed, fingerprints))
    edges_df = find_hamming_edges(
        table(spark, [(node,) for node in nodes], "node long"),
        claimed_count,
        radius,
        tile_rows,
    )
    expected_edges = [
        pair for pair in combinations(nodes, 2) if distance(*pair) <= radius
    ]
    assert find_component_ids(nodes, edges_df.collect()) == find_component_ids(
        nodes, expected_edges
    )


def test_keeps_one_row_per_group_with_duplicates_and_null_ids(spark):
    rng = random.Random(1)
    shared_text, null_id_text, first_text, second_text = (
        generate_text(rng, 50) for _ in range(4)
    )
    rows = [
        (None, shared_text),
        *[(n, shared_text) for n in range(5, 300)],
        *[(5, shared_text), (None, null_id_text)] * 3,
    ]
    rows += [
        (400, first_text),
        (400, second_text),
        (500, None),
        (501, ""),
        (600, generate_text(rng, 1000) * 400),
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 AS doc", "2 AS node", "map(1, 2) AS row", "3 AS count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 5, 400, 400, 500, 600]
    groups = values(group_by_simhash(docs), "doc_id", "component_id")
    assert len(groups) == len(rows) and groups[:5] == [(None, None)] * 3 + [
        (None, 5),
        (5, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_by_simhash(table(spark, [])).count()
        == drop_near_duplicates(table(spark, [])).count()
        == 0
    )

"""Test chunked encoding, decoding and token counting against the tokenizers library run on full texts."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermill.llm import bpe, token_counts
from ledgermill.llm.token_counts import count_tokens
from ledgermill.llm.vocabulary import Vocabulary
from tests.comparison import values
from tests.llm.corpus import generate_text, table

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

# Synthetic fragments covering edge cases in word splitting, normalisation and special-token handling.
TEXT_FRAGMENTS = [
    *[
        "a",
        "the",
        "Ünd",
        "İ",
        "ΣΑΣ",
        "漢字",
        "😀",
        "7",
        "2024",
        ".",
        "!?",
        "'",
        "'s",
        "'ll",
        "\x00",
        "\x1c",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u180e",
        "\ufeff",
    ],
    *[
        "e\u0301",
        "\u0316",
        "\u0301",
        "\u1112\u1161\u11ab",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "|>",
    ],
]


def generate_edge_case_texts(count, seed):
    rng = random.Random(seed)

    def make_segment():
        fragment = rng.choice(TEXT_FRAGMENTS)
        return rng.choices(
            [fragment, fragment * rng.randint(2, 90), generate_text(rng, 6)], [30, 2, 3]
        )[0]

    long_runs = [
        "".join(rng.choices("etaoinsh", k=5000)),
        "a" * 3001,
        " " * 2000 + "x",
        "ab" * 1500 + " end",
    ]
    diacritics = (
        generate_text(rng, 150)
        + " a"
        + "\u0316" * 1500
        + "\u0301 "
        + generate_text(rng, 150)
    )
    return [
        *long_runs,
        diacritics,
        *(
            "".join(make_segment() for _ in range(rng.randint(1, 500)))
            for _ in range(count)
        ),
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def name(request):
    return request.param


@pytest.fixture(scope="module")
def vocabulary(name):
    return Vocabulary(name)


@pytest.fixture(scope="module")
def library(name, tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / name))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, library, texts):
    assert vocabulary.is_local
    assert vocabulary.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == [
        ids_of(library, text) for text in texts
    ]


@pytest.mark.parametrize("leaf_chars", [40, 700])
def test_merged_chunks_match_full_text_encoding_regardless_of_split_points(
    vocabulary, library, leaf_chars
):
    for text in generate_edge_case_texts(40, leaf_chars):
        chunks = [
            text[start:end] for start, end in bpe.bisect_range(0, len(text), leaf_chars)
        ]
        assert bpe.merge_chunk_tokens(
            vocabulary, chunks, [*map(vocabulary.ids_of, chunks)]
        ).tolist() == ids_of(library, text)


def test_merge_inside_long_word_reencodes_only_a_small_window(
    vocabulary, library, monkeypatch
):
    chunks = [
        "".join(random.Random(seed).choices("etaoinsh", k=20_000)) for seed in (1, 2)
    ]
    ids = [*map(vocabulary.ids_of, chunks)]
    encoded_lengths = []
    original_encode = vocabulary.ids_of
    monkeypatch.setattr(
        Vocabulary,
        "ids_of",
        lambda _, text: encoded_lengths.append(len(text)) or original_encode(text),
    )
    assert bpe.merge_chunk_tokens(vocabulary, chunks, ids).tolist() == ids_of(
        library, "".join(chunks)
    )
    assert sum(encoded_lengths) < 1000


def test_encode_and_decode_match_reference_tokenizer(spark, name, library):
    texts = [None, "", "short", *generate_edge_case_texts(25, 1)]
    vocabulary = Vocabulary(name)
    encoded_df = bpe.encode(table(spark, enumerate(texts)), vocabulary, leaf_chars=600)
    actual = values(
        encoded_df.withColumn("back", bpe.decode("token_ids", vocabulary)),
        "doc_id",
        "token_ids",
        "back",
    )
    expected = [ids_of(library, text) for text in texts]
    assert actual == [
        (n, ids, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(expected)
    ]
    if library.decoder is not None:
        assert [decoded for *_, decoded in actual] == [text or "" for text in texts]


def test_decode_skips_unknown_and_null_ids(spark, name, library):
    df = table(
        spark,
        [(1, None), (2, []), (3, [None, -1, 500, 10**6, 600])],
        "doc_id long, ids array<long>",
    )
    actual = values(
        df.withColumn("text", bpe.decode("ids", Vocabulary(name))), "doc_id", "text"
    )
    assert actual == [(1, ""), (2, ""), (3, library.decode([500, 600]))]


def test_counts_are_exact_and_only_unaligned_documents_retry_with_wider_overlap(
    spark, name, library, monkeypatch
):
    texts = [None, "", "short", *generate_edge_case_texts(60, 2)]
    docs_per_attempt = []
    splice = token_counts._splice

    def splice_spy(long_docs, *args):
        docs_per_attempt.append(long_docs.count())
        return splice(long_docs, *args)

    monkeypatch.setattr(token_counts, "_splice", splice_spy)
    counts_df = count_tokens(
        table(spark, enumerate(texts)),
        Vocabulary(name),
        chunk_chars=301,
        overlap_chars=45,
    )
    assert values(counts_df, "doc_id", "n_tokens") == [
        (n, len(ids_of(library, text))) for n, text in enumerate(texts)
    ]
    assert docs_per_attempt[0] > docs_per_attempt[1] > 0


def test_handles_long_texts_duplicates_and_null_ids_and_replaces_conflicting_columns(
    spark, name, library
):
    long_text = generate_text(random.Random(3), 40_000)
    vocabulary = Vocabulary(name)
    rows = [
        (None, long_text),
        (1, "a b"),
        (1, "a b"),
        (2, long_text),
        (2, long_text),
        (2, long_text + " and more"),
    ]
    docs = table(spark, rows).selectExpr(
        "*", "7 AS copies", "8 AS row", "'x' AS n_tokens", "'y' AS token_ids"
    )
    expected = [(doc_id, 7, 8, ids_of(library, text)) for doc_id, text in rows]
    columns = ["doc_id", "copies", "row", "token_ids"]
    assert values(bpe.encode(docs, vocabulary, keep=columns), *columns) == expected
    columns = ["doc_id", "copies", "row", "n_tokens"]
    assert values(count_tokens(docs, vocabulary, keep=columns), *columns) == [
        (*row[:3], len(row[3])) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [])
    vocabulary = Vocabulary("byte_bpe_50k.json")
    assert (
        bpe.encode(docs, vocabulary).count()
        == count_tokens(docs, vocabulary).count()
        == 0
    )


def test_falls_back_to_full_text_encoding_when_tokenizer_does_not_support_chunking(
    spark, tmp_path, tokenizer_dir
):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    vocabulary = Vocabulary("prefixed.json", str(tmp_path))
    text = "one\ntwo three\nfour " * 40
    docs = table(spark, [(1, text)])
    ids = ids_of(Tokenizer.from_str(json.dumps(config)), text)
    assert not vocabulary.is_local
    assert values(bpe.encode(docs, vocabulary, leaf_chars=50), "token_ids") == [ids]
    assert values(count_tokens(docs, vocabulary, chunk_chars=50), "n_tokens") == [
        len(ids)
    ]

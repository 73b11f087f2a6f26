"""Test CRF inference against exhaustive enumeration, and language identification on unseen texts."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.crf import forward_backward
from ledgermill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_languages,
)
from tests.comparison import collect_records, values
from tests.llm.corpus import SYLLABLES, get_physical_plan, generate_text, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(seed, n_words):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(sorted(SYLLABLES) * 30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "aa"),
        (-1, "kalo", None),
        (-2, "12 34", "zz"),
        (-3, "kalo", "und"),
    ]
    return fit_language_model(
        table(spark, make_labelled_rows(1, 80) + invalid_rows, LABELLED_SCHEMA)
    )


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 2, 6] * 12
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    offset = 0
    for length in lengths:
        paths = np.array(list(product(range(3), repeat=length)))
        positions = offset + np.arange(length)
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )[:, None]
        np.add.at(marginals, (paths, positions), weights / weights.sum())
        np.add.at(
            transition_counts, (paths[:, :-1], paths[:, 1:]), weights / weights.sum()
        )
        offset += length
    actual = forward_backward(
        scores,
        transitions,
        np.concatenate([np.arange(length) == 0 for length in lengths]),
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_evidence_propagates_across_long_chain():
    scores = np.zeros((2, 1000))
    scores[1, 500] = 30
    marginals, _ = forward_backward(scores, 12 * np.eye(2), np.arange(1000) == 0)
    assert np.allclose(
        marginals[1], (1 + np.tanh(6) ** abs(np.arange(1000) - 500)) / 2, atol=1e-4
    )


@pytest.mark.parametrize("block_words", [1, 7, 100])
def test_blockwise_marginals_match_single_block(model, block_words):
    # Weak emission scores and strong self-transitions make every word depend on words many blocks away.
    weak_weights = {
        name: getattr(model.tagger, name) / 50
        for name in ("slot_weights", "lexicon_weights")
    }
    tagger = replace(
        model.tagger,
        transitions=model.tagger.transitions + 3 * np.eye(3),
        **weak_weights,
    )
    rng = random.Random(6)
    words = pa.array(
        [generate_text(rng, 1, rng.choice(model.languages)) for _ in range(400)]
    ).dictionary_encode()
    starts = np.isin(np.arange(400), [0, 1, 14, 100, 330])
    ((_, expected),) = tagger.marginals(words, starts)
    blocks = [
        block
        for _, block in tagger.marginals(words, starts, scores_at_once=3 * block_words)
    ]
    assert max(block.shape[1] for block in blocks) == block_words
    assert np.allclose(np.hstack(blocks), expected, atol=1e-4)


def test_predicts_language_of_unseen_short_texts(spark, model):
    result_df = identify_languages(
        table(spark, make_labelled_rows(2, 5), LABELLED_SCHEMA), model
    )
    assert model.languages == sorted(SYLLABLES)
    assert (
        result_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count() >= 89
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_language_switches_and_disambiguates_shared_words_by_context(
    spark, model
):
    text = "kalo mitu na sopi loka tumi! 42 schung berein na üschck"
    (prediction,) = collect_records(
        identify_languages(table(spark, [(1, text)]), model)
    )
    assert [tuple(span.values()) for span in prediction["lang_spans"]] == [
        ("aa", 0, 6),
        ("bb", 6, 4),
    ]
    assert prediction["lang_pred"] == "aa" and prediction["score"] == pytest.approx(
        0.6, abs=0.05
    )
    assert (model.tagger.transitions.argmax(1) == np.arange(3)).all()


def test_scores_all_words_of_very_long_text(spark, model):
    rng = random.Random(3)
    text = (
        f"{generate_text(rng, 1000, 'aa')} " * 150
        + f"{generate_text(rng, 1000, 'cc')} " * 250
    )
    (prediction,) = collect_records(
        identify_languages(table(spark, [(1, text)]), model).drop("text")
    )
    assert prediction["lang_pred"] == "cc" and prediction["score"] == pytest.approx(
        0.625, abs=0.01
    )


def test_texts_without_letters_are_undetermined_and_conflicting_columns_are_replaced(
    spark, model
):
    rows = [(1, None), (2, ""), (3, "12 ... \n"), (None, "ЖИЛО"), (4, "k"), (4, "k")]
    docs = table(spark, rows).selectExpr(
        "*", "'x' AS SCORE", "1 AS row", "2 AS found", "3 AS `a.b`"
    )
    result_df = identify_languages(docs, model)
    assert result_df.columns == [
        "doc_id",
        "text",
        "score",
        "row",
        "found",
        "a.b",
        "lang_pred",
        "lang_spans",
    ]
    assert values(result_df.filter("score = 0"), "doc_id", "lang_pred") == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
    ]
    assert values(result_df.filter("lang_pred IN ('aa', 'bb', 'cc')"), "doc_id") == [
        None,
        4,
        4,
    ]


def test_filter_keeps_confident_predictions_in_requested_languages_and_runs_udf_once(
    spark, model
):
    docs = table(
        spark,
        [
            (1, "kalo mitu"),
            (2, "жило каны"),
            (3, "kalo mitu жило каны schung berein"),
            (4, "?"),
        ],
    )
    filtered_df = filter_languages(docs, model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert values(filtered_df, "doc_id") == [1, 2]
    assert values(filter_languages(docs, model, languages=["cc"]), "doc_id") == [2]


def test_model_is_invariant_to_row_order_and_duplicates(spark):
    rows = make_labelled_rows(4, 60)
    first, second = (
        fit_language_model(
            table(spark, data, LABELLED_SCHEMA).repartition(n_partitions),
            sample_passages=30,
        ).tagger
        for data, n_partitions in ((rows, 1), (rows[::-1] + rows[:1] * 90, 5))
    )
    assert np.array_equal(first.slot_weights, second.slot_weights)


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "kalo"), (2, "7")])
    assert (
        values(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(filter_languages(docs, empty_model), "doc_id") == [1]
    assert identify_languages(table(spark, []), model).count() == 0


def test_fits_model_on_single_labelled_letter(spark):
    model = fit_language_model(table(spark, [(1, "a", "aa")], LABELLED_SCHEMA))
    assert values(
        identify_languages(table(spark, [(1, "other words")]), model),
        "lang_pred",
        "score",
    ) == [("aa", 1.0)]


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="3 languages"):
        fit_language_model(
            table(spark, make_labelled_rows(5, 2), LABELLED_SCHEMA), max_languages=2
        )

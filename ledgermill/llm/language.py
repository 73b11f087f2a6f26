"""Word-level language identification with support for code-switching.

A conditional random field (CRF) assigns each word a probability per language, and a text is classified
as the language with the highest expected word count. Corpora label documents rather than words, so the
CRF is trained on synthetic code-switched sequences built from word spans of labelled documents.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from ledgermill.functions.columns import pushdown_barrier
from ledgermill.llm.batches import to_list_array, map_texts, run_starts
from ledgermill.llm.columns import pack, sanitize_text, unpack
from ledgermill.llm.crf import WordTagger
from ledgermill.operators.joins import LookupTable

UNDETERMINED = "und"

# A training passage: up to 200 characters starting at a letter, plus up to 40 more to finish the last word.
_PASSAGE_PATTERN = r"(?s)\p{L}.{0,199}\S{0,40}"
_MEAN_RUN_WORDS, _RUNS_PER_CHAIN = 24, 6
_SPAN_FIELDS = ["lang", "first_word", "n_words"]
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass
class LanguageModel:
    """The learned languages and a CRF tagger whose labels index them. ``tagger`` is None if there are no languages."""

    languages: list[str]
    tagger: WordTagger | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the columns added by ``identify_languages`` for one batch of texts."""
        words, text_ids = _words(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        scores = np.zeros((max(len(self.languages), 1), len(texts)))
        labels = np.zeros(len(words), np.int32)
        for batch, marginals in (
            self.tagger.marginals(words, run_starts(text_ids)) if self.tagger else ()
        ):
            scores += [
                np.bincount(text_ids[batch], row, len(texts)) for row in marginals
            ]
            labels[batch] = marginals.argmax(0)
        n_words = np.bincount(text_ids, minlength=len(texts))
        scores /= np.maximum(n_words, 1)
        predictions = np.where(n_words > 0, scores.argmax(0), len(self.languages))

        starts = np.flatnonzero(run_starts(text_ids, labels))
        word_offsets = starts - (np.cumsum(n_words) - n_words)[text_ids[starts]]
        runs = [
            names.take(labels[starts]),
            word_offsets,
            np.diff(starts, append=len(words)),
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(runs, _SPAN_FIELDS),
            np.bincount(text_ids[starts], None, len(texts)),
        )
        columns = [names.take(predictions), np.minimum(scores.max(0), 1), spans]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_spans"])


def fit_language_model(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    sample_passages: int = 6000,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Train a model for the languages in ``label_column`` on a bounded sample of the texts.

    The sample has at most ``sample_passages`` passages of up to 240 characters, split evenly across
    languages, but with at least one per language. Passages are sampled by hash from anywhere in the
    distinct texts, so row order and duplicates have no effect. Rows with a null or ``und`` label, or with
    no letters, are ignored. If no rows remain, the model has no languages.

    The model is sent to every task and takes 1 MB per language, so exceeding ``max_languages`` raises ValueError.
    """
    texts = labelled.select(
        col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    sample = _sample_passages(texts, sample_passages, max_languages, seed)
    words, passage_ids = _words(sample["passage"].combine_chunks())
    if not len(words):
        return LanguageModel([], None)
    languages = sample["label"].combine_chunks().dictionary_encode()
    labels = languages.indices.to_numpy()[passage_ids]

    rng = np.random.default_rng(seed)
    run_ids = (
        np.cumsum(
            run_starts(passage_ids) | (rng.random(len(words)) < 1 / _MEAN_RUN_WORDS)
        )
        - 1
    )
    shuffled_run_ids = rng.permutation(run_ids[-1] + 1)[run_ids]
    word_order = np.argsort(shuffled_run_ids, kind="stable")
    starts = run_starts(shuffled_run_ids[word_order] // _RUNS_PER_CHAIN)
    tagger = WordTagger.fit(
        words.take(word_order), labels[word_order], starts, len(languages.dictionary)
    )
    return LanguageModel(languages.dictionary.to_pylist(), tagger)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row, replacing any columns with those names.

    Words are whitespace-delimited tokens, lower-cased and stripped of non-letters. Each text is tagged as
    one sequence regardless of length. ``score`` is the expected fraction of words in ``lang_pred``; ties go
    to the language that sorts first. ``lang_spans`` lists runs of words with the same most likely language,
    using zero-based word offsets. A text is ``und`` with score 0 if it is null, empty or has no letters, or
    if the model has no languages. Predictions depend only on the text, and no shuffle is required.
    """
    predicted = pack(docs, text=col(text_column))
    predicted = predicted.select(
        "*",
        pushdown_barrier(
            map_texts(model.predict, "text", _PREDICTION_SCHEMA).alias("found")
        ),
    )
    return unpack(
        predicted,
        {name: f"found.{name}" for name in ("lang_pred", "score", "lang_spans")},
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Run ``identify_languages`` and keep rows in one of ``languages`` with a score of at least ``min_score``.

    The defaults allow every learned language and keep a text split evenly between two languages. Texts
    with no letters are dropped. A model with no languages cannot classify, so it keeps all other rows.
    """
    predictions = identify_languages(docs, model, text_column=text_column)
    if not model.languages:
        return predictions.filter(size("lang_spans") > 0)
    allowed_languages = model.languages if languages is None else list(languages)
    return predictions.filter(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    )


def _sample_passages(
    texts: DataFrame, n_passages: int, max_languages: int, seed: int
) -> pa.Table:
    """Return a sorted sample of ``label, passage`` rows, stratified by label.

    Texts are downsampled by hash first, so only a few are split into passages and shuffled.
    """
    texts = texts.filter((col("label") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    key = shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / 2.0**53
    label_stats = LookupTable(
        texts.groupBy("label").agg(
            approx_count_distinct(key).alias("texts"), F.min(key).alias("least")
        ),
        ["label"],
    )
    if (languages := label_stats.table.count()) > max_languages:
        raise ValueError(
            f"the labels name {languages} languages, more than max_languages"
        )
    quota = max(n_passages // max(languages, 1), 1)
    sampled = label_stats.join_to(texts).filter(
        key <= col("least") + quota / greatest("texts", lit(1))
    )
    passages = sampled.select(
        "label",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("passage"),
    )
    hash_window = Window.partitionBy("label").orderBy(
        xxhash64(lit(seed), "passage"), "passage"
    )
    selected = (
        passages.distinct()
        .withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= quota)
    )
    return selected.toArrow().sort_by([("label", "ascending"), ("place", "ascending")])


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return all words in order, with the index of each word's source text."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"\PL+", ""
    ).dictionary_encode()
    words = normalized.take(encoded.indices)
    has_letter = (
        pc.binary_length(words.dictionary).to_numpy()[words.indices.to_numpy()] > 0
    )
    return (
        words.filter(has_letter),
        pc.list_parent_indices(tokens).to_numpy()[has_letter],
    )

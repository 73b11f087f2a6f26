"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last returns only ``DOCUMENT_COLUMNS``. For the handling of nulls, empty or very long texts,
duplicate rows and empty tables, see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from ledgermill.llm import bpe, recipe
from ledgermill.llm.language import fit_language_model, filter_languages
from ledgermill.llm.line_dedup import remove_repeated_lines
from ledgermill.llm.queries import read_table, token_checksums
from ledgermill.llm.simhash import drop_near_duplicates
from ledgermill.llm.vocabulary import Vocabulary
from ledgermill.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as a corpus language, and fill null ``lang`` with the prediction."""
    filtered = filter_languages(docs.select(DOCUMENT_COLUMNS), fit_language_model(docs))
    return filtered.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, drop documents left blank as a result, and update ``n_chars``."""
    cleaned = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    filtered = cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (SimHash Hamming distance of at most 3)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document appears once for each epoch that uses it."""
    return recipe.build_training_mix(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token IDs and add checksums of the IDs and the decoded text."""
    vocabulary = Vocabulary(recipe.ENCODING_TOKENIZER)
    return bpe.encode(docs, vocabulary, keep=["doc_id", "lang", "source"]).select(
        "*", *token_checksums(vocabulary)
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``, storing each result under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Corpus operators applied to whole tables, exposed as functions of ``(spark, inputs)``.

``inputs`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from ledgermill.llm import bpe, recipe
from ledgermill.llm.chat import format_turns, extract_loss_texts, parse_turns
from ledgermill.llm.columns import is_finite_vector
from ledgermill.llm.embedding_dedup import group_by_embedding
from ledgermill.llm.language import fit_language_model, identify_languages
from ledgermill.llm.line_dedup import remove_repeated_lines
from ledgermill.llm.search import search_top_k
from ledgermill.llm.sharding import assign_shards
from ledgermill.llm.simhash import group_by_simhash
from ledgermill.llm.token_counts import count_tokens
from ledgermill.llm.vocabulary import Vocabulary
from ledgermill.sources.filesystem import literal_path
from ledgermill.sources.inputs import Inputs, input_path


def read_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(literal_path(input_path(inputs, table)))


NEAREST_VECTORS_SQL = """
WITH scaled AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, pool.vec_id, list_dot_product(asked.vector, pool.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM scaled WHERE vec_id % 100 = 0) asked JOIN scaled pool ON asked.vec_id <> pool.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 10 neighbours by fixed-point inner product for each vector whose id is divisible by 100."""
    valid_embeddings = read_table(spark, inputs, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    fixed_point = transform("embedding", lambda x: floor(1024 * x.cast("double")))
    vectors = valid_embeddings.select("vec_id", fixed_point.alias("embedding"))
    return search_top_k(
        vectors.filter("vec_id % 100 = 0"), vectors, 10
    ).withColumnRenamed("candidate_id", "vec_id")


def document_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from model training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_table(spark, inputs, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def mixed_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the training mix: one row per sampled document and epoch, with its domain, language and source."""
    training_mix = recipe.build_training_mix(read_table(spark, inputs, "documents"))
    domain = recipe.source_to_domain(col("source")).alias("domain")
    return training_mix.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER down AS last, lead(number, 3) OVER down AS next,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS passage
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    FROM windows WHERE last IS NOT NULL QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, number FROM (
        SELECT own.doc_id, unnest(generate_series(own.number, coalesce(touching.number, own.last))) AS number
        FROM repeats own LEFT JOIN repeats touching ON touching.doc_id = own.doc_id AND touching.number = own.next
    )
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    (SELECT count(*) FROM covered WHERE covered.doc_id = documents.doc_id) AS n_removed_lines
FROM documents LEFT JOIN kept USING (doc_id)
"""


def documents_without_repeated_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    docs = read_table(spark, inputs, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_removed_lines")


def encoded_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded text."""
    vocabulary = Vocabulary(recipe.ENCODING_TOKENIZER)
    return bpe.encode(read_table(spark, inputs, "documents"), vocabulary).select(
        "doc_id", *token_checksums(vocabulary)
    )


def token_checksums(vocabulary: Vocabulary) -> list[Column]:
    """Build the ``n_tokens, ids_sha256, decoded_sha256`` columns from ``token_ids``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    ]


def near_duplicate_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group vectors at cosine similarity >= 0.95 and return each vector's links, group and keep flag."""
    return group_by_embedding(read_table(spark, inputs, "embeddings"), 0.95)


def document_shards(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    text = coalesce("text", lit(""))
    doc_sizes = read_table(spark, inputs, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + recipe.RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        doc_sizes, recipe.SHARDS, size="size", group="text_hash"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def document_token_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    docs = read_table(spark, inputs, "documents").select(
        "doc_id", "text", n_bytes.alias("n_bytes")
    )
    token_counts = count_tokens(
        docs, Vocabulary(recipe.COUNTING_TOKENIZER), keep=["doc_id", "n_bytes"]
    )
    return token_counts.withColumn(
        "over_limit", col("n_tokens") > recipe.CONTEXT_TOKENS
    )


def near_duplicate_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group at Hamming distance <= 3."""
    groups = group_by_simhash(
        read_table(spark, inputs, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return sizes and checksums of its turns and loss text."""
    parsed = format_turns(turns).select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "learned"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )

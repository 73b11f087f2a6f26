"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgermill.llm.mixing import MixLevel, mix_sources

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SHARDS = 40
RECORD_HEADER_BYTES = 16

# Sources for each curated domain. All other sources map to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8"),
    "science": ("src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 45, "books": 25, "news": 15, "science": 15}
LANGUAGE_WEIGHTS = {"en": 52, "de": 16, "fr": 16, "es": 16}
OTHER_LANGUAGE_WEIGHT = 4
MAX_EPOCHS = 2


def source_to_domain(source: Column) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    return coalesce(
        *[
            when(source.isin(*names), domain)
            for domain, names in DOMAIN_SOURCES.items()
        ],
        lit("web")
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Sample a mix matching the word count of ``docs``, weighted by domain and language, then evenly by source."""
    levels = [
        MixLevel(source_to_domain(col("source")), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    ]
    return mix_sources(docs, levels, max_epochs=MAX_EPOCHS)

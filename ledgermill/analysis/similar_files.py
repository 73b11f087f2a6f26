"""Detect export files with near-duplicate key sets using locality-sensitive hashing (LSH).

Each file is reduced to a MinHash signature and a theta sketch of its keys. To avoid comparing all pairs,
only files that match on a signature band are candidates. Their sketches then estimate Jaccard similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    md5,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from ledgermill.operators.joins import LookupTable, tiled_join
from ledgermill.operators.staging import has_complete_key
from ledgermill.schema import SOURCE_FILE, LEDGER_KEY
from ledgermill.sources.scratch import materialize

# Pairs with Jaccard similarity 0.9 become candidates 99.99% of the time; at 0.3, under 1% do.
_BANDS = 12
_HASHES_PER_BAND = 6

# A sketch retains 2^11 keys. Smaller files are compared exactly, larger ones to within about 0.01.
_SKETCH_BITS = 11


def find_similar_files(staged: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Return ``file_a, file_b, overlap`` for pairs whose keys have Jaccard similarity of at least ``min_overlap``.

    Files with identical sketches are grouped into a ``family``, and only families are compared. Duplicate
    exports therefore add no comparison cost until families are expanded back into file pairs.
    """
    file_sketches = materialize(_build_file_sketches(staged), "file-summaries")
    members = file_sketches.select("family", SOURCE_FILE)
    families = file_sketches.drop(SOURCE_FILE).dropDuplicates(["family"])
    multi_file_families = members.groupBy("family").count().filter("count > 1")
    self_pairs = multi_file_families.selectExpr(
        "family", "family AS other", "1d AS overlap"
    )
    family_pairs = materialize(
        _estimate_overlaps(families)
        .filter(col("overlap") >= min_overlap)
        .union(self_pairs),
        "families",
    )

    left_files = tiled_join(family_pairs, members, ["family"]).selectExpr(
        f"{SOURCE_FILE} AS one",
        "family = other AS same_family",
        "other AS family",
        "overlap",
    )
    pairs = tiled_join(left_files, members, ["family"]).filter(
        f"NOT same_family OR one < {SOURCE_FILE}"
    )
    return pairs.select(
        least("one", SOURCE_FILE).alias("file_a"),
        greatest("one", SOURCE_FILE).alias("file_b"),
        "overlap",
    )


def _build_file_sketches(staged: DataFrame) -> DataFrame:
    keys = staged.filter(has_complete_key()).select(
        SOURCE_FILE, xxhash64(*LEDGER_KEY).alias("key")
    )
    minhash_exprs = [
        f"min(xxhash64(key ^ {seed}))" for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = [
        expr(f"xxhash64({', '.join(minhash_exprs[band::_BANDS])})")
        for band in range(_BANDS)
    ]
    # Aggregating the MinHashes together with the sketch would disable their codegen and take twice as long.
    signatures = keys.groupBy(SOURCE_FILE).agg(array(*bands).alias("bands"))
    sketches = keys.groupBy(SOURCE_FILE).agg(
        theta_sketch_agg("key", _SKETCH_BITS).alias("sketch")
    )
    return sketches.join(signatures, SOURCE_FILE).withColumn("family", md5("sketch"))


def _estimate_overlaps(families: DataFrame) -> DataFrame:
    buckets = families.select("family", explode("bands").alias("bucket"))
    candidates = tiled_join(
        buckets, buckets.withColumnRenamed("family", "other"), ["bucket"]
    )
    candidates = (
        candidates.filter("family < other").select("family", "other").distinct()
    )

    sketches = LookupTable(families.select("family", "sketch"), ["family"])
    left_sketches = sketches.join_to(candidates).selectExpr(
        "other AS family", "family AS other", "sketch AS other_sketch"
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "other_sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "other_sketch", _SKETCH_BITS + 2)
    )
    return sketches.join_to(left_sketches).select(
        "family", "other", (intersection_size / union_size).alias("overlap")
    )

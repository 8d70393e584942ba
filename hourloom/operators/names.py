"""Normalization and fuzzy matching of people's names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import join_aggregate, join_fanning_out
from hourloom.sources.scratch import materialize

# Spark has no function for Unicode normalization, but it ships the ICU library for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"

# In names longer than this, each wildcard spans several characters to bound the pattern count.
_MAX_WILDCARDS = 64


def normalize_name(name: Column) -> Column:
    """Normalize an already trimmed name to Unicode NFC and lowercase, and collapse spaces."""
    nfc_name = F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit("compose"), name, F.lit(False)
    )
    has_non_ascii = F.octet_length(name) > F.length(name)
    return F.regexp_replace(
        F.lower(F.when(has_non_ascii, nfc_name).otherwise(name)), " +", " "
    )


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows whose `name` values are within Levenshtein distance 1, measured in code points.

    Returns the other columns of both sides and the `distance`. Matching names share the prefix and
    suffix around the edit, so an equi-join on patterns with a wildcard at each position finds every
    pair without comparing unrelated names. The join uses hashes of distinct names, which keeps rows
    narrow for long names and few for common ones, and each pair's distance is computed once.
    """
    candidates = (
        _wildcard_patterns(left, "left_hash")
        .join(_wildcard_patterns(right, "right_hash"), "pattern")
        .select("left_hash", "right_hash")
        .distinct()
    )
    for side, df in (("left", left), ("right", right)):
        names = (
            df.select(F.xxhash64("name"), "name").toDF(f"{side}_hash", side).distinct()
        )
        candidates = join_aggregate(candidates, names, [f"{side}_hash"])
    distance = F.levenshtein("left", "right", 1).cast("long").alias("distance")
    matches = candidates.select("left", "right", distance).filter(
        F.col("distance") >= 0
    )
    left_matches = materialize(
        matches.join(left.withColumnRenamed("name", "left"), "left").drop("left")
    )
    pairs = join_fanning_out(
        left_matches, right.withColumnRenamed("name", "right"), "right"
    )
    return pairs.select(
        *left.drop("name").columns, *right.drop("name").columns, "distance"
    )


def _wildcard_patterns(df: DataFrame, hash_col: str) -> DataFrame:
    """Build blocking keys based on the longer length in a pair: this name's length, or one more."""
    name = F.col("name")
    max_len = F.col("longer")
    start = F.col("start")
    width = F.ceil(max_len / _MAX_WILDCARDS).cast("int")
    pattern = F.xxhash64(
        max_len, F.left(name, start), F.right(name, max_len - start - width)
    )
    return (
        df.select("name")
        .distinct()
        .withColumn("longer", F.explode(F.sequence(F.length(name), F.length(name) + 1)))
        .filter(max_len > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), max_len - 1, width)))
        .select(F.xxhash64(name).alias(hash_col), pattern.alias("pattern"))
    )

"""Bloom filter operators that reduce the number of rows shuffled.

The filter is stored as a broadcast table of 64-bit words. It has no false negatives but allows false positives,
so an exact join or aggregation must follow. Adding more keys only increases the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast at about a million rows, regardless of the number of keys.
WORDS = 2**20


def _fingerprint(key: Sequence[str]) -> Column:
    """Return a non-null 40-bit hash of the key, truncated to reduce shuffle size since hashes do not compress."""
    return F.shiftrightunsigned(
        F.xxhash64(*[F.col(name).cast("string") for name in key]), 24
    )


def _word(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, 12).bitwiseAND(WORDS - 1)


def _bloom_mask(fingerprint: Column) -> Column:
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(fingerprint, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    return first_bit.bitwiseOR(second_bit)


def _build_bloom_filter(df: DataFrame, fingerprint: Column) -> DataFrame:
    unset_bits = F.coalesce(
        F.bitwise_not(F.bit_or(_bloom_mask(fingerprint))), F.lit(-1)
    )
    return F.broadcast(
        df.groupBy(_word(fingerprint).alias("_word")).agg(unset_bits.alias("_unset"))
    )


def _might_contain(fingerprint: Column) -> Column:
    return (F.col("_word") == _word(fingerprint)) & (
        F.col("_unset").bitwiseAND(_bloom_mask(fingerprint)) == 0
    )


def prefilter_by_keys(
    df: DataFrame, key: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus possible false positives, without shuffling ``df``."""
    return df.join(
        _build_bloom_filter(keys_df, _fingerprint(keys_df.columns)),
        _might_contain(_fingerprint(key)),
        "left_semi",
    )


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str], at_most: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed to occur no more than ``at_most`` times, and all other rows.

    Rows with the same key stay together, and nulls compare equal. Only fingerprints are shuffled, at the cost
    of scanning ``df`` three times.
    """
    df = df.withColumn("_fingerprint", _fingerprint(key))
    fingerprint = F.col("_fingerprint")
    duplicate_fingerprints = (
        df.groupBy(fingerprint).count().filter(F.col("count") > at_most)
    )
    flagged_df = df.join(
        _build_bloom_filter(duplicate_fingerprints, fingerprint),
        _might_contain(fingerprint),
        "left",
    )
    temp_cols = ("_fingerprint", "_word", "_unset")
    return flagged_df.filter("_word IS NULL").drop(*temp_cols), flagged_df.filter(
        "_word IS NOT NULL"
    ).drop(*temp_cols)

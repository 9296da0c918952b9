"""Reports over credits across all title types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.text import is_non_empty

# Spark's freqItems requires a support of at least 1e-4, and we pass min_share / 2.
_MIN_ALLOWED_SHARE = 0.0002


def prolific_people(principals: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the people with at least ``min_share`` of all credits, without a full shuffle by person.

    A Misra-Gries summary yields at most 2 / ``min_share`` candidates, with no false negatives. A second
    pass counts each candidate and puts everyone else in one group, so the final counts are exact.
    """
    if not _MIN_ALLOWED_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {_MIN_ALLOWED_SHARE} and 1, not at {min_share}"
        )
    credits = principals.filter(is_non_empty("nconst")).select("nconst")
    frequent_items = credits.freqItems(["nconst"], min_share / 2)
    candidates = frequent_items.select(F.explode("nconst_freqItems").alias("candidate"))
    counts = (
        credits.join(
            F.broadcast(candidates), F.col("nconst") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("nconst"))
        .agg(F.count("*").alias("approx_credits"))
        .withColumn("total_credits", F.sum("approx_credits").over(Window.partitionBy()))
    )
    credit_share = F.col("approx_credits") / F.col("total_credits")
    return counts.filter(F.col("nconst").isNotNull() & (credit_share >= min_share))

"""Pipeline that converts a table of raw documents into tokenised training data.

Each stage reads the previous stage's output and is materialized as Parquet under ``spark.checkpoint.dir``, so
losing an executor only reruns tasks of the current stage. Every stage except the last preserves its input columns,
regardless of their names. All stages accept an empty table, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import decontamination, language, near_duplicates, pieces, secret_scan
from reelmart.llm.frames import read_table_parallel, read_table
from reelmart.llm.queries import train_language_model, train_randomness_model
from reelmart.storage.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified confidently, including null texts and texts without letters.

    The model is trained on the labels in the ``documents`` table in ``sf_dir``. Filtering ignores a row's own
    label, so the label may be null and duplicate rows are either all kept or all dropped.
    """
    return language.filter_identified(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles overlap by 80%, keeping the lowest doc_id in each group.

    Exact duplicate rows are reduced to one. Rows with no words or no id never match another row and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped; a null text has a null length."""
    masked_df = secret_scan.mask_secrets(docs, train_randomness_model(docs))
    return masked_df.withColumn(
        "n_chars", F.length(F.make_valid_utf8("text")).cast("long")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, adding or overwriting the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    A null or empty text has no tokens. Slices are kept small because earlier shuffles leave little free heap.
    """
    return pieces.encode(docs, pieces.PieceTokenizer(), slice_bytes=1 << 20)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table_parallel(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

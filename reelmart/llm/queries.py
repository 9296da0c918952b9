"""Queries that run the operators with their production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    decontamination,
    html_extraction,
    language,
    pieces,
    quality_rules,
    secret_scan,
    string_models,
)
from reelmart.llm.frames import read_table_parallel, read_table
from reelmart.llm.near_duplicates import MinHashConfig, near_duplicate_groups
from reelmart.llm.url_filter import RuleIndex, apply_url_rules, write_rule_index
from reelmart.llm.warc_reader import read_records
from reelmart.llm.warc_writer import write_packages
from reelmart.session import create_small_dataframe
from reelmart.storage.scratch import scratch_path

# The crawl's URL rules: verdict, host and path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return read_table_parallel(spark, location, "documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model, excluding the 25% holdout set."""
    return language.train(docs.filter(~_is_held_out()))


def train_randomness_model(docs: DataFrame) -> string_models.RandomnessModel:
    """Train a model that distinguishes random keys from identifiers and corpus words."""
    return string_models.train(string_models.generate_labelled_samples(docs))


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with round-trip and reference parity checks."""
    encoded = pieces.encode(
        _documents(spark, location), pieces.PieceTokenizer(), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "parity", "token_ids")


def page_main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = read_table_parallel(spark, location, "pages")
    return html_extraction.extract(pages, html_extraction.default_model()).select(
        "page_id", "url", "text", "n_chars"
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write the pages to ZIP packages and read back each page's WARC record."""
    packages = write_packages(
        read_table(spark, location, "pages"), scratch_path(spark, "archives")
    )
    records = read_records(packages, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _build_quality_metrics(spark: SparkSession, location: str) -> DataFrame:
    return quality_rules.write_quality_metrics(
        _documents(spark, location), scratch_path(spark, "ledger")
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results under the base and current policies."""
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    return quality_rules.apply_policy(_build_quality_metrics(spark, location)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            base_failed.alias("base_failed"),
            "kept",
            "failure_bits",
            "failed_rules",
            "policy_version",
        ),
    )


def quality_rule_ablations(spark: SparkSession, location: str) -> DataFrame:
    """For each policy and quality rule, count the documents and words that disabling the rule would recover."""
    return quality_rules.compute_ablations(_build_quality_metrics(spark, location))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    index_dir = scratch_path(spark, "url-rules")
    write_rule_index(
        create_small_dataframe(
            spark, URL_RULES, "verdict STRING, host STRING, path STRING"
        ),
        index_dir,
    )
    verdicts = apply_url_rules(
        read_table(spark, location, "pages"), RuleIndex.load(spark, index_dir)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of those spans, and all spans as a string."""
    docs = _documents(spark, location)
    pattern_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(docs, train_randomness_model(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Flag benchmark contamination per document and list the matches as comma-separated ``item_id:edits``."""
    docs = _documents(spark, location)
    benchmark = read_table(spark, location, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(transform(matches, found -> concat_ws(':', found.item_id, found.edits)), ',') AS items",
    )


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        _documents(spark, location), MinHashConfig(shingle_words=4)
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = _documents(spark, location)
    predictions = language.identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "kept",
    )

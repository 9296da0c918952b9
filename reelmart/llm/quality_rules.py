"""Document quality rules backed by a persisted metrics table, using only built-in Spark functions.

Texts are scanned once, without a shuffle. The table stores their metrics and a bitmask of failed rules, so
applying another policy or running a rule ablation never rescans the text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.frames import bind, with_struct_fields

WINDOW_WORDS = 8

# Failure condition for each rule. A rule's position is its bit in persisted bitmasks, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "small_vocabulary": "n_distinct_words * n_distinct_words < n_words",
}


def rule_mask(names: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Drops a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = F.bit_count(failure_bits.bitwiseAND(rule_mask(self.minor)))
        return (failure_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting"),
    minor=("repeated_lines", "few_letters", "odd_word_length", "small_vocabulary"),
)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by any n-gram of ``WINDOW_WORDS`` words that occurs more than once.

    A hash check short-circuits texts with no repeated n-grams. For the rest, the n-grams themselves are sorted
    to make duplicates adjacent, so the count is exact.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - WINDOW_WORDS, 0)
        .otherwise(
            bind(
                bind(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": word_chars - F.regexp_count(text, F.lit(r"[^\p{L}\s]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    return bind(
        all_words,
        lambda words: bind(
            non_blank_lines, lambda lines: compute_metrics(words, lines)
        ),
    )


def write_quality_metrics(
    docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Write and return the ``keep`` columns, quality metrics and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text is treated as empty: all its
    metrics are 0 and it fails ``too_few_words``. Texts are never truncated. A metric exactly at a rule's
    threshold passes. Duplicate rows are preserved, empty input produces an empty table, and a ``keep`` column
    with the same name as a metric is overwritten.
    """
    valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    with_metrics = with_struct_fields(
        docs.select(*dict.fromkeys([*keep, text])), bind(valid_text, _quality_metrics)
    )
    bits = sum(
        F.expr(condition).cast("long") * rule_mask([name])
        for name, condition in RULES.items()
    )
    metrics = with_metrics.withColumn("failure_bits", bits).drop(*({text} - set(keep)))
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and ``failed_rules`` (comma-separated rule names)."""
    bits = F.col("failure_bits")
    failed_rules = F.concat_ws(
        ",", *[F.when(bits.bitwiseAND(rule_mask([name])) != 0, name) for name in RULES]
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the effect of disabling each rule: one row per policy and rule, or no rows for empty input.

    ``n_failed`` documents fail the rule. Without it the policy would keep ``n_rescued`` more documents, containing
    ``words_rescued`` words, in addition to ``n_kept``. ``always_with`` and ``ever_with`` are the bitwise AND and
    OR of the failing documents' bitmasks. The input is pre-aggregated to one row per distinct bitmask.
    """
    bits = F.col("failure_bits")
    counts_by_mask = metrics.groupBy(bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            (bits.bitwiseAND(rule_mask([name])) != 0).alias("failed"),
            policy.keeps(bits).alias("kept"),
            (
                policy.keeps(bits.bitwiseAND(~rule_mask([name]))) & ~policy.keeps(bits)
            ).alias("rescued"),
        )
        for policy in policies
        for name in RULES
    ]
    return (
        counts_by_mask.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(failed, docs, 0)) AS n_failed"),
            F.expr("sum(if(kept, docs, 0)) AS n_kept"),
            F.expr("sum(if(rescued, docs, 0)) AS n_rescued"),
            F.expr("sum(if(rescued, words, 0)) AS words_rescued"),
            F.expr("bit_and(failure_bits) FILTER (WHERE failed) AS always_with"),
            F.expr("bit_or(failure_bits) FILTER (WHERE failed) AS ever_with"),
        )
    )

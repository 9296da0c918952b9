"""Secret detection and masking, using only built-in Spark functions and no shuffle.

Three regexes match common secret formats. Any other long run of key characters is a secret of kind ``random`` if
it is much more likely under the Markov model of random strings than under the model of ordinary identifiers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.frames import bind
from reelmart.llm.string_models import RandomnessModel

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, rank: INT, end: INT>>"


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling in O(n log n); appending to an array in a loop would be O(n^2)."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_shifted
        )

    return bind(numbers.cast("ARRAY<INT>"), scan)


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of a pattern's leftmost, non-overlapping matches that satisfy ``predicate``.

    Splitting on the pattern gives the gaps between matches; offsets are prefix sums of the gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def build_span(match: Column, end: Column) -> Column:
            return F.when(
                predicate(match),
                F.struct(end - F.length(match), F.lit(SECRET_KINDS.index(kind)), end),
            )

        spans = F.array_compact(F.zip_with(matches, ends, build_span)).cast(_SPANS_TYPE)
        return F.when(
            F.exists(matches, lambda match: predicate(match)), spans
        ).otherwise(F.array().cast(_SPANS_TYPE))

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_chars: int = 20,
    min_nats: float = 10.0,
    min_nats_per_char: float = 0.3,
) -> Column:
    """Return a text's secrets as (``kind``, ``start``, ``end``) structs, sorted by start, then ``SECRET_KINDS`` order.

    Offsets are 0-based code points, the end is exclusive, and spans of different kinds may overlap. An
    ``assign`` span runs from the keyword to the end of the value. A ``random`` span has at least ``min_chars``
    characters, and its log-likelihood ratio meets both thresholds. Null and empty texts have no spans.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def is_random(match: Column) -> Column:
        return model.log_ratio(match) >= F.greatest(
            F.lit(min_nats), min_nats_per_char * F.length(match)
        )

    def label_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def find_spans(content: Column) -> Column:
        return F.concat(
            _match_spans(content, "assign", _ASSIGNMENT_PATTERN, has_long_value),
            _match_spans(content, "access", _ACCESS_KEY_PATTERN),
            _match_spans(content, "hex", _HEX_PATTERN),
            _match_spans(
                content,
                "random",
                f"(?<!{_KEY_CHAR_PATTERN}){_KEY_CHAR_PATTERN}{{{min_chars},}}",
                is_random,
            ),
        )

    return F.transform(
        F.sort_array(bind(F.make_valid_utf8(F.coalesce(text, F.lit(""))), find_spans)),
        label_span,
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each text. Texts are never truncated.

    Duplicate rows are preserved, empty input produces empty output, and an existing ``secrets`` column is overwritten.
    """
    return docs.withColumn("secrets", secret_spans(F.col(text_col), model))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside all spans, using the mask as the delimiter.

    With starts and ends sorted independently, each segment runs from one end to the next start. Segments are
    sliced from the UTF-32 encoding, whose fixed width allows seeking to an offset without scanning the text.
    """
    valid_text = F.make_valid_utf8(text)
    byte_order_mark = F.lit("\ufeff".encode("utf-32-be"))
    segment_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    segment_stops = F.array_append(spans["start"], F.length(valid_text))

    def split_text(utf32: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            segment_bytes = F.concat(
                byte_order_mark, F.substring(utf32, 4 * start + 1, 4 * (stop - start))
            )
            is_empty_boundary = (start == stop) & (
                (start == 0) | (4 * stop == F.length(utf32))
            )
            return F.when(
                (start < stop) | is_empty_boundary, F.decode(segment_bytes, "UTF-32")
            )

        return F.zip_with(segment_starts, segment_stops, extract_segment)

    return F.when(F.size(spans) == 0, text).otherwise(
        F.array_join(bind(F.encode(valid_text, "UTF-32"), split_text), mask)
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in the text column with the mask, merging overlapping or adjacent spans.

    Texts without secrets, including null and empty ones, are unchanged, as are all other columns.
    """
    spans = secret_spans(F.col(text_col), model)
    return docs.withColumn(
        text_col,
        bind(
            spans, lambda bound_spans: _mask_spans(F.col(text_col), bound_spans, mask)
        ),
    )

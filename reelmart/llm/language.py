"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import map_texts
from reelmart.llm.frames import lot, with_struct_fields

UNDETERMINED = "und"

# Limits the size of the model, which is serialized to every task.
MAX_LANGUAGES = 500

# Compress in chunks of this size; in longer inputs, back-references to the text itself would outweigh the dictionary.
_CHUNK_BYTES = 4096

# Without padding, Zstandard stores very short inputs uncompressed, giving the same size for every dictionary.
_PADDING = bytes(64)

_MIN_ENTRY_BYTES = 4


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content Zstandard dictionary for each language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]


def train(
    labeled_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_docs: int = 500,
    dictionary_bytes: int = 32_768,
) -> LanguageModel:
    """Build each language's dictionary from its most frequent words in at most ``sample_docs`` distinct texts.

    Rows with a null text or label are ignored. Words more than twice as frequent in another language are excluded,
    as they probably come from quotations. The most frequent words go last, where matches are cheapest to encode.
    """
    valid_df = labeled_df.select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna()
    doc_counts = dict(
        valid_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .head(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} different labels")
    if not doc_counts:
        return LanguageModel({})

    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    lang_window = Window.partitionBy("lang")
    candidates_df = valid_df.filter(
        lot("text") * doc_count < 2 * sample_docs
    ).distinct()
    ranked_df = candidates_df.withColumn(
        "place", F.row_number().over(lang_window.orderBy(lot("text")))
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{1,64}"), 0)
    )
    words_df = ranked_df.filter(F.col("place") <= sample_docs).select(
        "lang", F.explode(words).alias("word")
    )
    top_words_df = (
        words_df.groupBy("lang", "word")
        .agg((F.count("*") / F.least(doc_count, F.lit(sample_docs))).alias("share"))
        .withColumn("highest", F.max("share").over(Window.partitionBy("word")))
        .filter("2 * share >= highest")
        .withColumn(
            "place",
            F.row_number().over(
                lang_window.orderBy(F.desc("share"), lot("word"), "word")
            ),
        )
        .filter(F.col("place") <= dictionary_bytes // _MIN_ENTRY_BYTES)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)[
        "word"
    ]
    contents = dict(
        top_words_df.groupBy("lang").agg(F.array_join(sorted_words, " ")).collect()
    )
    return LanguageModel(
        {
            label: f" {contents.get(label, '')} ".encode()[-dictionary_bytes:]
            for label in doc_counts
        }
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=4,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Return the compressed size in bytes per text and dictionary, after normalizing to single-spaced lowercase words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\p{L}\p{M} ]+", " "
    )
    chunks, row_indices = [], []
    for row_index, text in enumerate(normalized.cast(pa.large_binary()).to_pylist()):
        padded = b" ".join([b"", *text.split(), _PADDING])
        for start in range(0, len(padded), _CHUNK_BYTES):
            chunks.append(padded[start : start + _CHUNK_BYTES])
            row_indices.append(row_index)
    sizes = (
        [
            len(compressed)
            for compressed in map(_build_compressor(content).compress, chunks)
        ]
        for content in dictionaries
    )
    return np.stack(
        [np.bincount(row_indices, chunk_sizes) for chunk_sizes in sizes], axis=1
    )


def predict_language(
    text: Column | str, model: LanguageModel, min_margin: float = 0.005
) -> Column:
    """Predict the language of the full text, as a struct of ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``kept``.

    The margin is the relative gap between the two smallest compressed sizes; a single-language model is compared
    with an empty dictionary. Below ``min_margin``, ``kept`` is false but the prediction is still returned. Ties go
    to the more frequent language. The score is the softmax of the negated compressed sizes in bytes. Null texts,
    texts without letters, and all texts under an empty model are labeled ``und`` and rejected.
    """
    labels = np.array([*model.dictionaries, UNDETERMINED], dtype=object)
    num_languages = len(model.dictionaries)
    dictionaries = [*model.dictionaries.values(), *[b""] * (2 - num_languages)]

    def classify(texts: pa.Array) -> pa.Array:
        sizes = _compressed_sizes(texts, dictionaries)
        best_index = sizes[:, : max(num_languages, 1)].argmin(axis=1)
        best_size = sizes[np.arange(len(sizes)), best_index]
        second_best_size = np.sort(sizes, axis=1)[:, 1]
        is_classifiable = pc.match_substring_regex(texts, r"\p{L}").fill_null(
            False
        ).to_numpy(False) & (num_languages > 0)
        margin = is_classifiable * (second_best_size - best_size) / second_best_size
        score = is_classifiable * np.exp(
            -np.logaddexp.reduce(best_size[:, None] - sizes, axis=1)
        )
        predictions = pa.array(
            labels[np.where(is_classifiable, best_index, num_languages)], pa.string()
        )
        columns = [predictions, score, margin, is_classifiable & (margin >= min_margin)]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "margin", "kept"]
        )

    return map_texts(
        text, classify, "lang_pred STRING, score DOUBLE, margin DOUBLE, kept BOOLEAN"
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text", **options
) -> DataFrame:
    """Add the fields of ``predict_language`` as columns, without a shuffle.

    Duplicate rows are preserved, empty input gives empty output, and columns with the same names are overwritten.
    """
    return with_struct_fields(docs_df, predict_language(text, model, **options))


def filter_identified(
    docs_df: DataFrame, model: LanguageModel, text: str = "text", **options
) -> DataFrame:
    """Return the rows accepted by ``predict_language``, including duplicates, with all columns unchanged."""
    return docs_df.filter(predict_language(text, model, **options)["kept"])

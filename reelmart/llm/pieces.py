"""SentencePiece encoding and decoding with the ``tokenizers`` library. Neither requires a shuffle."""

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from reelmart.llm.batches import byte_sizes, map_slices, map_texts, slice_bounds
from reelmart.llm.frames import with_struct_fields
from reelmart.llm.piece_model import convert_sentencepiece_model

DEFAULT_MODEL = "piece_bpe_32k.model"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SPACE_BETWEEN_WORDS = re.compile(r" (?<=[\w!-~] )(?=[\w!-~])")
_PLAIN_WORD_PATTERN = r"^[\pL\pN!-~]+$"
_WORDS_PER_LINE = 200

# The backend uses on the order of a hundred bytes per character, so batches are capped at this size to bound memory.
_BATCH_BYTES = 256 << 10

# Edge cases on which tokenizer backends tend to differ.
_VALIDATION_TEXTS = (
    "",
    " ",
    "The quick brown fox, 1234.5!",
    "  runs   of          spaces  ",
    "tabs\tand\r\nline ends\n\n",
    "<s> </s> <unk> <0x41> ▁marker",
    "Straße, ﬁancée, Ωμέγα, 東京, 🙂, \U0010fffd",
)


def _map_in_batches(
    values: pa.Array, func: Callable[[list], list], return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to batches of texts or token id sequences, converting one batch at a time to Python objects."""
    results = [pa.array([], return_type)]
    for start, stop in slice_bounds(byte_sizes(values), _BATCH_BYTES):
        batch = values[start:stop].to_numpy(False)
        py_values = [
            value.tolist() if isinstance(value, np.ndarray) else value
            for value in batch
        ]
        results.append(pa.array(func(py_values), return_type))
    return pa.concat_arrays(results)


class PieceTokenizer:
    """A SentencePiece model file (by default the one in ``$TOKENIZER_DIR``) on the ``tokenizers`` backend.

    Loading fails unless the rebuilt model and the SentencePiece library agree on some difficult texts. Each
    task encodes its batches with ``threads`` threads, which ``spark.task.cpus`` should allow for.
    """

    def __init__(self, path: str | None = None, threads: int = 2):
        model_proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._model = convert_sentencepiece_model(model_proto)
        self._threads = threads
        self.original = SentencePieceProcessor(model_proto=model_proto)
        for text in _VALIDATION_TEXTS:
            if self._model.tokenizer.encode(text).ids != self.original.encode(text):
                raise ValueError(
                    f"the rebuilt model encodes {text!r} unlike SentencePiece"
                )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode texts to token ids, splitting between words if the model allows it. Each distinct part is encoded once."""
        split_text = (
            _SPACE_BETWEEN_WORDS.split
            if self._model.splits_at_spaces
            else lambda text: [text]
        )
        parts = _map_in_batches(
            pa.array(texts, pa.string()),
            lambda batch: list(map(split_text, batch)),
            pa.list_(pa.string()),
        )
        dict_encoded = parts.flatten().dictionary_encode()
        token_ids = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(parts.offsets), token_ids.values
        )

    def decode(self, sequences: list[list[int]]) -> list[str]:
        return [
            self._model.finish(
                self._model.tokenizer.decode(ids, skip_special_tokens=False)
            )
            for ids in sequences
        ]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        encode_batch = self._model.tokenizer.encode_batch_fast
        return _map_in_batches(
            texts,
            lambda batch: [encoding.ids for encoding in encode_batch(batch)],
            _TOKEN_IDS_TYPE,
        )

    def _encode_distinct(self, parts: pa.Array) -> pa.ListArray:
        """Encode deduplicated text parts.

        The backend is slow on many short inputs, so plain words are joined into lines and their ids split afterwards.
        """
        is_word = pc.match_substring_regex(parts, _PLAIN_WORD_PATTERN).to_numpy(False)
        words = parts.filter(is_word)
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_LINE), len(words)], words
        )
        ids = self._encode_each(pc.binary_join(lines, " ")).flatten()
        word_offsets = np.flatnonzero(self._model.starts_word[ids.to_numpy()])
        if len(word_offsets) != len(words):
            # The normalizer split a word into several, so fall back to encoding each part separately.
            return self._encode_each(parts)
        encoded = [
            pa.ListArray.from_arrays(np.append(word_offsets, len(ids)), ids),
            self._encode_each(parts.filter(~is_word)),
        ]
        return pa.concat_arrays(encoded).take(
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )


def encode(
    docs_df: DataFrame,
    tokenizer: PieceTokenizer,
    text: str = "text",
    verify: bool = False,
    slice_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to it).

    The round trip fails when the model's normalizer changes the text, as with a literal "▁". With ``verify``,
    each text is also encoded by the SentencePiece library and ``parity`` reports whether the ids match; this
    doubles the cost. For unigram models, the two may pick different segmentations when scores tie in single
    precision. A null text is treated as empty and has no tokens.
    Duplicate rows are preserved, empty input gives empty output, and columns with the same names are overwritten.

    Words are deduplicated within slices of ``slice_bytes`` of text. Larger slices are faster, but a slice uses about
    15 times its size in memory.
    """
    flags = ["round_trip", "parity"] if verify else ["round_trip"]

    def encode_slice(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        ids = tokenizer.encode(texts.to_pylist())
        round_trip = pc.equal(_map_in_batches(ids, tokenizer.decode, texts.type), texts)
        columns = [ids, ids.value_lengths().cast(pa.int64()), round_trip]
        if verify:
            reference_ids = _map_in_batches(
                texts,
                partial(tokenizer.original.encode, num_threads=1),
                _TOKEN_IDS_TYPE,
            )
            columns.append(
                pa.array(
                    [
                        actual.equals(expected)
                        for actual, expected in zip(ids, reference_ids, strict=True)
                    ]
                )
            )
        return pa.StructArray.from_arrays(columns, ["token_ids", "n_tokens", *flags])

    schema = ", ".join(
        [
            "token_ids ARRAY<INT>, n_tokens BIGINT",
            *(f"{flag} BOOLEAN" for flag in flags),
        ]
    )
    return with_struct_fields(
        docs_df, map_texts(text, encode_slice, schema, slice_bytes)
    )


def decode(
    df: DataFrame, tokenizer: PieceTokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode arrays of token ids into a ``decoded`` text column.

    A null array decodes to null. Control pieces, null ids and out-of-vocabulary ids are skipped.
    """
    vocab_size = tokenizer.original.get_piece_size()

    def decode_slice(sequences: pa.Array) -> pa.Array:
        valid_ids = [
            [
                token
                for token in ids or ()
                if token is not None and 0 <= token < vocab_size
            ]
            for ids in sequences.to_pylist()
        ]
        return pa.array(
            tokenizer.decode(valid_ids),
            pa.string(),
            mask=sequences.is_null().to_numpy(False),
        )

    return df.withColumn("decoded", map_slices(token_ids, decode_slice, "STRING"))

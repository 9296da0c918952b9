"""A SentencePiece model file, rebuilt as a tokenizer of the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model: a number is cut off")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs. Values are integers for varints, otherwise raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model: a field is malformed")
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _parse_piece(message: bytes) -> Piece:
    """Parse a piece into the form used by the converted vocabulary.

    Replacing the metaspace marker with a space once here is much cheaper than substituting it in every text.
    It also frees the marker to delimit special pieces, so that input text can never match one.
    """
    fields = dict(_iter_protobuf_fields(message))
    text = fields[_TEXT].decode().replace(METASPACE, " ")
    kind = fields.get(_KIND, _NORMAL)
    if kind in (_UNKNOWN, _CONTROL, _UNUSED):
        text = f"{METASPACE}{text}{METASPACE}"
    return Piece(text, struct.unpack("<f", fields.get(_SCORE, bytes(4)))[0], kind)


def _build_unigram(
    pieces: list[Piece], unknown: int, byte_fallback: bool
) -> models.Model:
    # Penalize byte pieces so that literal text such as <0x41> scores higher when tokenized character by character.
    byte_penalty = 7 * (min(piece.score for piece in pieces) - 1)
    vocab = [
        (piece.text, byte_penalty if piece.kind == _BYTE else piece.score)
        for piece in pieces
    ]
    return models.Unigram(vocab, unknown, byte_fallback)


def _build_bpe(pieces: list[Piece], unknown: int, byte_fallback: bool) -> models.Model:
    """Build a BPE model, inferring the merges because the model file does not store them.

    Any two pieces that concatenate to a third form a merge, ranked by descending score of the merged piece.
    """
    ranked = sorted(
        (piece for piece in pieces if piece.kind == _NORMAL),
        key=lambda piece: -piece.score,
    )
    normal_tokens = {piece.text for piece in ranked}
    candidate_merges = (
        (piece.text[:i], piece.text[i:])
        for piece in ranked
        for i in range(1, len(piece.text))
    )
    return models.BPE(
        {piece.text: token_id for token_id, piece in enumerate(pieces)},
        [pair for pair in candidate_merges if normal_tokens.issuperset(pair)],
        unk_token=pieces[unknown].text,
        fuse_unk=True,
        byte_fallback=byte_fallback,
        ignore_merges=any(piece.kind == _USER_DEFINED for piece in pieces),
    )


def _build_normalizer(spec: dict) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(spec[_CHARACTER_MAP])]
        if spec.get(_CHARACTER_MAP)
        else []
    )
    if spec.get(_SQUEEZE_SPACES, True):
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {METASPACE}]+\z|(?<= ) +"), "")
        )
    if spec.get(_DUMMY_PREFIX, True):
        steps.append(normalizers.Prepend(" "))
    return normalizers.Sequence([*steps, normalizers.Replace(METASPACE, " ")])


def _build_pre_tokenizer(symbols: list[str]) -> pre_tokenizers.PreTokenizer:
    """Isolate user-defined symbols for whole-token lookup, and split literal byte-piece text so it cannot match."""
    patterns = "|".join(map(re.escape, symbols)), r"\A<(?=0x\h\h>\z)"
    return pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated") for pattern in patterns]
    )


class ConvertedTokenizer(NamedTuple):
    """A converted tokenizer and the model metadata needed for encoding and decoding.

    Attributes:
        splits_at_spaces: whether splitting a text at a space between words and encoding the parts gives the same ids.
        starts_word: for each id, whether its piece begins with the metaspace marker.
        prefix: the dummy prefix that the normalizer prepends to a text.
        surfaces: the surface forms of the marker-delimited special pieces that have one.
    """

    tokenizer: Tokenizer
    splits_at_spaces: bool
    starts_word: np.ndarray
    prefix: str
    surfaces: dict[str, str]

    def finish(self, decoded: str) -> str:
        """Post-process decoder output: strip the dummy prefix and replace special pieces with their surface form, or drop them."""
        if METASPACE not in decoded:
            return decoded.removeprefix(self.prefix)
        parts = [
            part
            for part in re.split(f"({METASPACE}[^{METASPACE}]*{METASPACE})", decoded)
            if part
        ]
        first, *rest = [
            part for part in parts if part[0] != METASPACE or part in self.surfaces
        ] or [""]
        return "".join(
            self.surfaces.get(part, part)
            for part in [first.removeprefix(self.prefix), *rest]
        )


def convert_sentencepiece_model(model_proto: bytes) -> ConvertedTokenizer:
    """Convert a unigram or BPE model, including its normalizer, metaspace marker, scores and byte fallback."""
    fields = list(_iter_protobuf_fields(model_proto))
    pieces = [_parse_piece(message) for number, message in fields if number == _PIECES]
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    build_model = {_UNIGRAM: _build_unigram, _BPE: _build_bpe}.get(
        trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    )
    unk_id = next(
        (token_id for token_id, piece in enumerate(pieces) if piece.kind == _UNKNOWN),
        None,
    )
    if unk_id is None:
        raise ValueError("not a SentencePiece model: it has no piece for unknown text")
    if (
        build_model is None
        or trainer_spec.get(_MARKER_AS_SUFFIX)
        or not normalizer_spec.get(_ESCAPE_SPACES, True)
    ):
        raise ValueError(
            "only unigram and BPE models that put the metaspace marker before a word are supported"
        )

    tokenizer = Tokenizer(
        build_model(pieces, unk_id, bool(trainer_spec.get(_BYTE_FALLBACK)))
    )
    tokenizer.normalizer = _build_normalizer(normalizer_spec)
    if symbols := sorted(
        (piece.text for piece in pieces if piece.kind == _USER_DEFINED),
        key=len,
        reverse=True,
    ):
        tokenizer.pre_tokenizer = _build_pre_tokenizer(symbols)
    tokenizer.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
    prefix = " " if normalizer_spec.get(_DUMMY_PREFIX, True) else ""
    return ConvertedTokenizer(
        tokenizer,
        splits_at_spaces=bool(prefix)
        and not any(" " in piece.text.lstrip(" ") for piece in pieces),
        starts_word=np.array([piece.text.startswith(" ") for piece in pieces]),
        prefix=prefix,
        surfaces={
            pieces[unk_id]
            .text: trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            .decode()
        },
    )

"""Parse a SentencePiece model file and convert it to a Hugging Face tokenizer."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Model type and piece type enum values from SentencePiece's protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Size in bytes of each fixed-width protobuf wire type.
_FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class SentencePieceModel:
    """A model's vocabulary and encoding settings. ``pieces``, ``scores`` and ``kinds`` are indexed by piece id."""

    model_type: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, serialized: bytes) -> SentencePieceModel:
        """Parse a serialized ``ModelProto`` using the field numbers and defaults from its schema."""
        model = _parse_protobuf_fields(serialized)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        trainer = _parse_protobuf_fields(b"".join(model[2]))
        normalizer = _parse_protobuf_fields(b"".join(model[3]))
        model_type = _last_or_default(trainer[3], UNIGRAM)
        whitespace_as_suffix = _last_or_default(trainer[24], 0)
        escapes_spaces = _last_or_default(normalizer[5], 1)
        if (
            model_type not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                f"only unigram and BPE models that start words with {SPACE_MARKER} are supported"
            )
        return cls(
            model_type,
            pieces=[_last_or_default(entry[1], b"").decode() for entry in entries],
            scores=[
                struct.unpack("<f", _last_or_default(entry[2], bytes(4)))[0]
                for entry in entries
            ],
            kinds=[_last_or_default(entry[3], NORMAL) for entry in entries],
            byte_fallback=bool(_last_or_default(trainer[35], 0)),
            character_map=_last_or_default(normalizer[2], b""),
            add_dummy_prefix=bool(_last_or_default(normalizer[3], 1)),
            remove_extra_whitespace=bool(_last_or_default(normalizer[4], 1)),
        )

    @property
    def encodes_words_apart(self) -> bool:
        """Whether a word preceded by a single space encodes to the same ids as it does in isolation."""
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.add_dummy_prefix
            and not spans_words
            and (self.remove_extra_whitespace or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with the same normalization, space marker, segmentation and byte fallback."""
        tokenizer = Tokenizer(
            self._unigram() if self.model_type == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = self._pre_tokenizer()
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        if self.add_dummy_prefix or self.remove_extra_whitespace:
            steps.append(
                decoders.Replace(
                    Regex(rf"\A{SPACE_MARKER}{'+' * self.remove_extra_whitespace}"), ""
                )
            )
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Replace(SPACE_MARKER, " ")]
        )
        return tokenizer

    def _pieces_of(self, piece_type: int) -> dict[str, float]:
        return {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == piece_type
        }

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespace:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _pre_tokenizer(self) -> pre_tokenizers.PreTokenizer:
        steps = []
        if user_defined := sorted(self._pieces_of(USER_DEFINED), key=len, reverse=True):
            steps.append(
                pre_tokenizers.Split(
                    Regex("|".join(map(re.escape, user_defined))), "isolated"
                )
            )
        if self.model_type == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so that it does not match the corresponding byte piece.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        return pre_tokenizers.Sequence(steps)

    def _spellings(self) -> list[str]:
        """Return the token strings, adding a space to reserved pieces so normalized text (no spaces) never matches."""
        templates = {UNKNOWN: " ⁇ ", CONTROL: " {}", UNUSED: " {}"}
        return [
            templates.get(kind, "{}").format(piece)
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _unigram(self) -> models.Unigram:
        return models.Unigram(
            list(zip(self._spellings(), self.scores)),
            self.kinds.index(UNKNOWN),
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model with merges ranked as in SentencePiece, by descending score of the merged piece.

        On ties, SentencePiece takes the leftmost pair, repeatedly extending one piece, so longer left parts rank first.
        """
        scores = self._pieces_of(NORMAL)
        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        tokens = self._spellings()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=USER_DEFINED in self.kinds,
        )


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes otherwise."""
    fields = defaultdict(list)
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
        fields[field_number].append(value if wire_type == 0 else stream.read(value))
    return fields


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) > 0x7F:
        value |= (byte & 0x7F) << shift
        shift += 7
    return value | byte << shift


def _last_or_default(values: list, default):
    return values[-1] if values else default

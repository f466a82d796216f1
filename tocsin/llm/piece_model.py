"""Vocabulary loading for SentencePiece byte-pair encoding (BPE) models."""

import re
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2

# SentencePiece escapes spaces with this character, and treats the character itself as a space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. Pieces are stored with literal spaces.

    ``ids`` and ``scores`` cover the normal pieces. ``byte_ids`` maps each byte value to its
    fallback id for out-of-vocabulary characters. ``surfaces`` maps each id to its decoded bytes.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    adds_leading_space: bool
    word_pattern: str


def _build_word_pattern(pieces: list[str]) -> str:
    """Build a regex that splits text only at boundaries that no piece can span.

    Characters that co-occur in a piece belong to the same character class, such as Latin letters
    or punctuation. A word is a run of characters from one class, plus any leading spaces.
    """
    char_classes: list[set[str]] = []
    for piece in pieces:
        if len(body := piece.lstrip(" ")) > 1:
            overlapping = [
                chars for chars in char_classes if not chars.isdisjoint(body)
            ]
            if len(overlapping) != 1 or not overlapping[0].issuperset(body):
                char_classes = [
                    chars for chars in char_classes if chars not in overlapping
                ]
                char_classes.append(set(body).union(*overlapping))
    run_patterns = [
        f"[{re.escape(''.join(sorted(chars)))}]++"
        for chars in sorted(char_classes, key=min)
    ]
    return f" *+(?:{'|'.join([*run_patterns, '[^ ]'])})| +"


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file. The file only needs to exist on the driver.

    Raises ValueError unless it is a BPE model with byte fallback and no text normalization, as
    used by language models.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
        raise ValueError(f"{path} is not a BPE model with byte fallback")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix
        or not trainer.split_by_whitespace
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(
            f"{path} rewrites its input, joins words or has user-defined pieces"
        )

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = [b""] * len(proto.pieces)
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(SPACE_MARKER, " ")
            ids[text], scores[text], surfaces[piece_id] = (
                piece_id,
                piece.score,
                text.encode(),
            )
        elif piece.type == piece_types.BYTE:
            byte_value = int(piece.piece.strip("<>"), 16)
            byte_ids[byte_value], surfaces[piece_id] = piece_id, bytes([byte_value])
    return PieceModel(
        ids=ids,
        scores=scores,
        byte_ids=byte_ids,
        unknown_id=trainer.unk_id,
        surfaces=surfaces,
        adds_leading_space=normalizer.add_dummy_prefix,
        word_pattern=_build_word_pattern(list(ids)),
    )

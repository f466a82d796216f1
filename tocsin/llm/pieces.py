"""SentencePiece backtracking encoder and matching decoder.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair
yields the same two pieces. The encoder therefore needs no priority queue of merges. It picks the
longest piece compatible with the previous one, backtracks if there is none, and marks the failed
position so it is never revisited. This runs in linear time.
"""

import re
import sys
from array import array
from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tocsin.llm.arrays import to_list_array, counts_to_offsets
from tocsin.llm.batches import batch_udf
from tocsin.llm.piece_model import SPACE_MARKER, PieceModel
from tocsin.llm.texts import text_or_empty

# Common words appear early, so a full cache stops accepting entries. Caches are reset once enough
# characters have been encoded on cache misses, in case the input distribution has changed.
_MOST_REMEMBERED = 1 << 17
_CHARACTERS_UNTIL_FORGETTING = 8_000_000
_ENCODE_BATCH_SIZE = 256
_NO_MERGE = float("-inf")
# Python's surrogateescape emits one of these per invalid byte; SentencePiece emits one U+FFFD.
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


class _BoundedCache(dict):
    """A dictionary that computes missing values and caches them up to a size limit."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self._compute(key)
        if len(self) < _MOST_REMEMBERED:
            self[key] = value
        return value


def _build_piece_matcher(pieces: Collection[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that matches multi-character pieces.

    Each match holds the offset from its first to its last character, and the pieces that are
    prefixes of it, longest first.
    """
    matcher = ahocorasick.Automaton()
    for piece in pieces:
        if len(piece) > 1:
            prefixes = (piece[:end] for end in range(len(piece), 1, -1))
            candidates = (
                *(sys.intern(prefix) for prefix in prefixes if prefix in pieces),
                piece[0],
            )
            matcher.add_word(piece, (len(piece) - 1, candidates))
    matcher.make_automaton()
    return matcher


class BacktrackingEncoder:
    """A per-task text encoder with bounded caches for words and piece pairs."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._words = re.compile(model.word_pattern)
        self._matcher = _build_piece_matcher(model.ids)
        self.forget()

    def forget(self) -> None:
        """Reset the caches. Their reference cycle with the encoder would otherwise delay cleanup."""
        self._word_ids = _BoundedCache(self._encode_word)
        self._piece_ids = _BoundedCache(self._encode_piece)
        self._may_follow = _BoundedCache(
            lambda left: _BoundedCache(partial(self._survive_merging, left))
        )
        self._characters_encoded = 0

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as piece ids."""
        if self._characters_encoded > _CHARACTERS_UNTIL_FORGETTING:
            self.forget()
        if text and self._model.adds_leading_space:
            text = f" {text}"
        words = self._words.findall(text.replace(SPACE_MARKER, " "))
        return np.frombuffer(b"".join(map(self._word_ids.__getitem__, words)), np.int32)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` yields the same two pieces.

        ``left`` is empty at the start of a word.
        """
        symbols = list(left + right)
        get_score = self._model.scores.get
        while len(symbols) > 1:
            scores = [
                get_score(first + second, _NO_MERGE)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == _NO_MERGE:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])

    def _encode_word(self, word: str) -> bytes:
        """Encode a word using the unique segmentation whose adjacent pieces are all compatible."""
        length = len(word)
        self._characters_encoded += length
        # Matches are ordered by end position, so the longest at each start overwrites the others.
        candidates = list(word)
        for match_end, (offset, prefixes) in self._matcher.iter(word):
            candidates[match_end - offset] = prefixes
        failed_bitset = bytearray(length // 8 + 1)
        compatibility_cache = self._may_follow
        pieces = [""]
        pos = 0
        while pos < length:
            is_compatible = compatibility_cache[pieces[-1]]
            for piece in candidates[pos]:
                if is_compatible[piece]:
                    end = pos + len(piece)
                    if not failed_bitset[end >> 3] >> (end & 7) & 1:
                        pieces.append(piece)
                        pos = end
                        break
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
        return b"".join(map(self._piece_ids.__getitem__, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        vocab = self._model.ids
        byte_ids = self._model.byte_ids
        ids = (
            [vocab[piece]]
            if piece in vocab
            else [byte_ids[byte] for byte in piece.encode()]
        )
        return array("i", ids).tobytes()


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    encoder = BacktrackingEncoder(model)
    for texts in batches:
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            chunk = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encoded = [encoder.encode(text) for text in chunk]
            yield to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])
    encoder.forget()


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's SentencePiece ids, without BOS or EOS ids.

    Rows are encoded independently, including duplicates, with no shuffle. A null or empty text
    has no ids. Ties between merges go to the leftmost. Control strings such as ``</s>`` are
    treated as plain text, and out-of-vocabulary characters fall back to bytes.

    Texts are never truncated, and empty input returns an empty DataFrame. Existing columns are
    preserved unless an output column of the same name overwrites them.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(model, batches)

    ids = batch_udf(docs.sparkSession, encode, "array<int>")(text_or_empty(text_column))
    return docs.withColumn("ids", ids)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


class Decoder:
    """Decodes piece ids to text."""

    def __init__(self, model: PieceModel) -> None:
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(model.surfaces)
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._may_hold_added_space = np.zeros(len(model.surfaces), bool)
        self._may_hold_added_space[list(model.ids.values())] = model.adds_leading_space

    def decode(self, given: np.ndarray) -> str:
        """Decode ids to text, removing the leading space added during encoding."""
        ids = np.where(
            (given >= 0) & (given < len(self._surfaces)), given, self._unknown_id
        )
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        # A multi-byte character never spans a control id.
        run_lengths = np.diff([0, *np.flatnonzero(is_control), len(ids)])
        runs = pc.binary_join(to_list_array(self._surfaces.take(ids), run_lengths), b"")
        text = "".join(map(_decode_utf8, runs.to_pylist()))
        first_text_id = ids[is_control.argmin()]
        return (
            text.removeprefix(" ")
            if self._may_hold_added_space[first_text_id]
            else text
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [self.decode(ids[start:end]) for start, end in pairwise(offsets)]
        )


def decode_pieces(
    rows: DataFrame, model: PieceModel, *, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of ids.

    Decoding reverses encoding, except that U+2581 becomes a space. A null or empty list decodes to
    an empty string. Control ids produce no output, null or out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decode_udf = batch_udf(rows.sparkSession, Decoder(model).decode_all, "string")
    return rows.withColumn("decoded", decode_udf(ids_column))


def encode_and_decode(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces``, using one Python worker per task, not two."""

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in _encode_batches(model, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode_all(ids)], ["ids", "decoded"]
            )

    round_trip_udf = batch_udf(
        docs.sparkSession, round_trip, "ids array<int>, decoded string"
    )
    return docs.withColumn(
        "ids", round_trip_udf(text_or_empty(text_column))
    ).withColumns({name: col("ids")[name] for name in ("ids", "decoded")})

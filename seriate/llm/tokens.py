"""Compute token counts and token ids with a pretrained tokenizer, in Arrow batches.

Texts are split wherever whitespace follows non-whitespace. Common tokenizers never merge across
such a boundary, so the pieces can be encoded independently. This bounds memory use for a text of
any length, allows batches to be balanced by byte size, and means a repeated piece is encoded once.

SentencePiece treats only the space as a delimiter, and prepends one to its input. For its models,
texts are split on spaces only, and the leading space is added here, once per text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from seriate.llm.batches import (
    WHITESPACE,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    find_segment_indices,
)
from seriate.llm.columns import require_positive, text_or_empty
from seriate.llm.piece_cache import ID_TYPE, Encode, PieceCache, flatten_ids

_SENTENCEPIECE_SUFFIX = ".model"

# Non-ASCII whitespace, which a tokenizer may merge with the whitespace that follows it.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# The code point SentencePiece uses to represent a space.
_SPACE_SYMBOL = 0x2581

# Splitting is disabled for a tokenizer if it changes the encoding of this text.
_PROBE_TEXT = (
    "It's  a test.\n\nOf the 12 345;\tcafé \u0301x\r\n  (y) \u00a0 漢字 z:\n}\n a b "
)

# Contains a safe boundary, so it can't occur inside a piece. As an added token, it delimits pieces
# that are encoded in a single call, which costs about half as much as one call per piece.
_SEPARATOR = b"\x7f "
_PIECES_PER_CALL = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: Column | str = "text",
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, excluding added special tokens.

    `tokenizer_path` points to a `tokenizers` file (.json) or a SentencePiece model (.model) on the
    machine that submits the job. The UDF returns only the counts, and no shuffle is needed.

    A null or empty text has zero tokens. All rows and columns are preserved, except that an
    existing `n_tokens` column is replaced.
    """
    encoder = PieceEncoder(docs.sparkSession, tokenizer_path, batch_bytes)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_indices, pieces in encoder.split(texts):
            np.add.at(counts, row_indices, encoder.lengths(pieces))
        return pa.array(counts)

    return docs.withColumn("n_tokens", token_count(text_or_empty(text_col)))


class PieceEncoder:
    """A tokenizer that is broadcast to the executors and loaded once per Python worker."""

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, batch_bytes: int = 4 << 20
    ):
        require_positive(batch_bytes=batch_bytes)
        self.batch_bytes = batch_bytes
        self._suffix = Path(tokenizer_path).suffix
        model_bytes = Path(tokenizer_path).read_bytes()
        self.splits_texts = _can_split(self._suffix, model_bytes)
        # Workers reuse a broadcast value across tasks, including the encoder `_known` caches in it.
        self._worker = spark.sparkContext.broadcast({"content": model_bytes})

    def split(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Split texts and yield (row indices, pieces) in order, in batches of about `batch_bytes`."""
        data, offsets = flatten_bytes(texts)
        if self.splits_texts and self._suffix == _SENTENCEPIECE_SUFFIX:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], 0x20)
            offsets = offsets + lengths_to_offsets(has_text)
        piece_start = 0
        for start in range(0, len(data), self.batch_bytes):
            end = min(start + self.batch_bytes, len(data))
            is_piece_end = np.zeros(end - start + 1, bool)
            is_piece_end[offsets[(offsets > start) & (offsets <= end)] - start] = True
            if self.splits_texts:
                is_piece_end[
                    _safe_boundaries(data, start + 1, end + 1, self._suffix) - start
                ] = True
            piece_offsets = np.append(piece_start, start + np.flatnonzero(is_piece_end))
            if len(piece_offsets) > 1:
                yield find_segment_indices(offsets, piece_offsets[:-1]), binary_array(
                    data, piece_offsets
                )
            piece_start = piece_offsets[-1]

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        packed_ids, indices = self._known(pieces)
        return pc.binary_length(packed_ids).take(indices).to_numpy() // ID_TYPE.itemsize

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces, and each piece's offsets into them."""
        packed_ids, indices = self._known(pieces)
        return flatten_ids(packed_ids.take(indices))

    def _known(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed token ids of the distinct pieces, and each piece's index into them."""
        worker_state = self._worker.value
        if "encode" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encode"] = PieceCache(
                _load_encoder(self._suffix, worker_state["content"], self.splits_texts)
            )
        dict_encoded = pieces.dictionary_encode()
        return worker_state["encode"](dict_encoded.dictionary), dict_encoded.indices


def _load_encoder(suffix: str, model_bytes: bytes, for_pieces: bool) -> Encode:
    if suffix == _SENTENCEPIECE_SUFFIX:
        return _load_sentencepiece(model_bytes, for_pieces)
    if suffix != ".json":
        raise ValueError(f"a tokenizer file ends in .json or .model, not in {suffix!r}")
    return _load_tokenizer(model_bytes, for_pieces)


def _load_sentencepiece(model_bytes: bytes, for_pieces: bool) -> Encode:
    processor = SentencePieceProcessor(model_proto=model_bytes)
    # A newline prefix absorbs the leading space that the model adds; its tokens are then dropped.
    prefix = "\n" if for_pieces else ""
    n_prefix_tokens = len(processor.encode(prefix))

    def encode(pieces: pa.Array) -> pa.Array:
        texts = [prefix + piece.decode(errors="replace") for piece in _as_bytes(pieces)]
        return _pack_ids(
            [ids[n_prefix_tokens:] for ids in processor.encode(texts, num_threads=1)]
        )

    return encode


def _load_tokenizer(model_bytes: bytes, for_pieces: bool) -> Encode:
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> list[int]:
        decoded = text.decode(errors="replace")
        return tokenizer.encode_batch_fast([decoded], add_special_tokens=False)[0].ids

    if not for_pieces:
        return lambda texts: _pack_ids(list(map(encode_text, _as_bytes(texts))))
    tokenizer.add_tokens([AddedToken(_SEPARATOR.decode(), normalized=False)])
    separator_id = tokenizer.token_to_id(_SEPARATOR.decode())

    def encode(pieces: pa.Array) -> pa.Array:
        groups = batched(_as_bytes(pieces), _PIECES_PER_CALL)
        encoded_groups = (
            encode_text(_SEPARATOR + _SEPARATOR.join(group)) for group in groups
        )
        ids = np.fromiter(chain.from_iterable(encoded_groups), ID_TYPE)
        separator_positions = np.flatnonzero(ids == separator_id)
        lengths = np.diff(separator_positions, append=len(ids)) - 1
        return binary_array(
            np.delete(ids, separator_positions), lengths_to_offsets(lengths)
        )

    return encode


def _as_bytes(pieces: pa.Array) -> Iterable[bytes]:
    return pieces.to_numpy(zero_copy_only=False)


def _pack_ids(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return binary_array(
        ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    )


def _safe_boundaries(data: np.ndarray, start: int, end: int, suffix: str) -> np.ndarray:
    """Return the positions in [start, end) where ASCII whitespace follows a visible character.

    `start` must be at least 1.
    """
    delimiters = b" " if suffix == _SENTENCEPIECE_SUFFIX else WHITESPACE
    positions = start + np.flatnonzero(data[start:end] <= 0x20)
    positions = positions[
        np.isin(data[positions], list(delimiters)) & (data[positions - 1] > 0x20)
    ]
    after_multibyte = np.flatnonzero(data[positions - 1] >= 0x80)
    prev_bytes = data[np.maximum(positions[after_multibyte, None] - [3, 2, 1], 0)] @ [
        1 << 16,
        1 << 8,
        1,
    ]
    spaces = [
        int.from_bytes(chr(code_point).encode())
        for code_point in (*_UNICODE_SPACES, _SPACE_SYMBOL)
    ]
    after_space = np.isin(prev_bytes, spaces) | np.isin(prev_bytes & 0xFFFF, spaces)
    return np.delete(positions, after_multibyte[after_space])


def _can_split(suffix: str, model_bytes: bytes) -> bool:
    prefix = " " if suffix == _SENTENCEPIECE_SUFFIX else ""
    data = np.frombuffer((prefix + _PROBE_TEXT).encode(), np.uint8)
    offsets = np.concatenate(
        [[0], _safe_boundaries(data, 1, len(data), suffix), [len(data)]]
    )
    split_ids = _load_encoder(suffix, model_bytes, for_pieces=True)(
        binary_array(data, offsets)
    )
    unsplit_ids = _load_encoder(suffix, model_bytes, for_pieces=False)(
        pa.array([_PROBE_TEXT.encode()])
    )
    return np.array_equal(flatten_ids(split_ids)[0], flatten_ids(unsplit_ids)[0])

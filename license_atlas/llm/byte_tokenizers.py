"""Tokenizers that map each token to a byte sequence, so tokens can be aligned with the text.

All of them encode the text with one leading space.
"""

import json
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from license_atlas.llm.batches import from_bytes, to_bytes
from license_atlas.llm.encoding import ID_TYPE, Encoder
from license_atlas.llm.words import SPACE

_SPACE_MARK = "▁"
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_BYTES = 32


class ByteTokenizer(Protocol):
    """A tokenizer whose `spellings` array maps each token id to its bytes."""

    spellings: pa.Array

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed texts into flattened token ids and per-text offsets."""


class TokenizerFile(NamedTuple):
    """A serialized tokenizer that can be sent to the executors."""

    is_json: bool
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a `.json` file as `tokenizers` byte-level BPE, or any other as SentencePiece."""
        return cls(path.endswith(".json"), Path(path).read_bytes())

    def open(self) -> ByteTokenizer:
        return (ByteLevelTokenizer if self.is_json else SentencePieceTokenizer)(
            self.content
        )


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer that treats added tokens as plain text."""

    def __init__(self, content: bytes):
        config = {**json.loads(content), "added_tokens": []}
        self.encode = Encoder(json.dumps(config)).encode

        # Printable bytes map to themselves, and the rest map to code points starting at 256.
        printable = [
            byte for byte in range(256) if byte != SPACE and chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 256)
        )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        decoded_tokens = (
            id_to_token.get(i, "").translate(codepoint_to_byte)
            for i in range(max(id_to_token) + 1)
        )
        self.spellings = pa.array(
            [token.encode("latin-1") for token in decoded_tokens], pa.large_binary()
        )


class SentencePieceTokenizer:
    """A tokenizer for SentencePiece models that add their own leading space (dummy prefix).

    Encodings are cached per word, unless the model has pieces that span word boundaries.
    """

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        token_bytes = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._keeps_to_words = not any(
            b" " in piece.lstrip(b" ") for piece in token_bytes
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_to_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
            # Keep a trailing space with its word, or it would be mistaken for the dummy prefix.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids, offsets = to_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        words = unique_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(~ids.astype(bool))
        id_lists = self._model.encode(
            [word[1:].decode() for word in words[cache_misses]], num_threads=1
        )
        id_array = pa.array(id_lists, pa.large_list(pa.uint32()))
        packed_ids = from_bytes(
            id_array.values.to_numpy(), id_array.offsets.to_numpy() * ID_TYPE.itemsize
        )
        ids[cache_misses] = packed_ids.to_numpy(zero_copy_only=False)
        if len(self._known) < _WORD_CACHE_SIZE:
            cacheable = cache_misses[
                np.diff(to_bytes(unique_words)[1])[cache_misses]
                <= _MAX_CACHED_WORD_BYTES
            ]
            self._known.update(zip(words[cacheable], ids[cacheable], strict=True))
        return pa.array(ids, pa.large_binary())

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

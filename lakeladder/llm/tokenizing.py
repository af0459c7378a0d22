"""Convert texts to token ids with a public tokenizer, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Container
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeladder.llm.arrays import offsets

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 40 << 20
_CHUNKS_PER_CALL = 256

_WHITESPACE = b" \n"
_PUNCTUATION = b".,;:!?"
_LETTERS = string.ascii_letters.encode()
_VISIBLE_ASCII = range(0x21, 0x7F)
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_UTF8_LEAD_BYTES = range(0xC3, 0xE0)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. Only the machine that starts the job needs the file."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


class Encoder:
    """Caching encoder whose token ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges a visible character with the following space, or a letter with
    punctuation. Texts are split at these boundaries, and each chunk's token ids are cached. For any
    other type of tokenizer, each text is treated as a single chunk.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        self._remembered = self._encoded(pa.array([], pa.large_string()))
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.id_count - 1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids as the raw bytes of an ``id_type`` array."""
        text_array = pa.array(texts, pa.large_string())
        _, text_offsets, content = text_array.buffers()
        text_bounds = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
        is_boundary = np.zeros(text_bounds[-1] + 1, bool)
        if self._may_cut:
            is_boundary[:-1] = _chunk_start_mask(
                content[: text_bounds[-1]].to_pybytes()
            )
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), content
        )

        dict_encoded = chunks.dictionary_encode()
        _, id_offsets, ids = (
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        id_bounds = np.frombuffer(id_offsets, np.int64, len(chunk_bounds))[
            np.searchsorted(chunk_bounds, text_bounds)
        ]
        return [
            ids[start:end].to_pybytes() for start, end in pairwise(id_bounds.tolist())
        ]

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["chunk"], chunks)
        )
        new_entries = self._encoded(
            chunks.filter(pc.invert(pc.is_in(chunks, cache_hits["chunk"])))
        )
        retained_entries = (
            cache_hits
            if self._remembered.nbytes > _MAX_CACHE_BYTES
            else self._remembered
        )
        self._remembered = pa.concat_tables([retained_entries, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(chunks, lookup["chunk"]))

    def _encoded(self, chunks: pa.Array) -> pa.Table:
        ids = bytearray()
        byte_sizes = np.zeros(len(chunks), np.int64)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += np.array(encoding.ids, self.id_type).tobytes()
            np.add.at(
                byte_sizes,
                start + np.array(encoding.word_ids, np.int64),
                self.id_type.itemsize,
            )
        buffers = [None, pa.py_buffer(offsets(byte_sizes)), pa.py_buffer(ids)]
        ids_array = pa.Array.from_buffers(pa.large_binary(), len(chunks), buffers)
        return pa.table({"chunk": chunks, "ids": ids_array})


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder shared by all tasks in a worker process.

    Tokenizer parallelism is disabled by default because each worker has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _chunk_start_mask(content: bytes) -> np.ndarray:
    def match_bytes(byte_values: Container[int], earlier: int = 0) -> np.ndarray:
        flags = content.translate(bytes(byte in byte_values for byte in range(256)))
        return np.roll(np.frombuffer(flags, bool), earlier)

    after_visible = match_bytes(_VISIBLE_ASCII, earlier=1) | match_bytes(
        _VISIBLE_UTF8_LEAD_BYTES, earlier=2
    )
    return after_visible & match_bytes(_WHITESPACE) | match_bytes(
        _LETTERS, earlier=1
    ) & match_bytes(_PUNCTUATION)


def _is_plain_byte_level(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        has_boundary = _chunk_start_mask(token["content"].encode())[1:].any()
        return not (
            has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(is_split_safe, definition["added_tokens"]))
    )

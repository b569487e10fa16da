"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Merging and decoding are implemented here. Only normalization and pre-tokenization are delegated to the
components configured in the file, because the vocabulary depends on their Unicode tables.
"""

import json
import re
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from tachbook.llm.batches import as_bytes, apply_in_chunks, concat_bytes
from tachbook.llm.columns import sanitize_text, expand_struct

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "packed_ids": pa.binary(), "decoded": pa.string()}
)
_ID_BYTES = 4
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48
# In vocabularies that encode spaces, no token spans a visible character and the space that follows it.
_WORD_BOUNDARY_PATTERN = re.compile(rb"(?<=[!-~])(?= )")
_TOMBSTONE = -1


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each text.

    No tokens are inserted, and texts are never truncated or padded. Special tokens that appear in the
    text map to their own ids. Null and empty texts produce an empty list. Every row is encoded, including
    duplicates and regardless of its other columns, and an empty input produces an empty result.
    """
    return docs.withColumn(
        "ids",
        apply_in_chunks(
            Vocabulary(tokenizer_path).encode, sanitize_text(text_col), _TOKEN_IDS_TYPE
        ),
    )


def decode(docs: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace the ``decoded`` column with the concatenated token strings for ``ids_col``.

    A byte-level vocabulary restores the original text. Without a decoder, tokens are joined with
    spaces. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    token_ids = coalesce(col(ids_col), array())
    return docs.withColumn(
        "decoded",
        apply_in_chunks(Vocabulary(tokenizer_path).decode, token_ids, pa.string()),
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` stores the ids as little-endian unsigned 32-bit integers, as training data loaders expect.
    """
    return expand_struct(
        docs,
        apply_in_chunks(
            Vocabulary(tokenizer_path).round_trip,
            sanitize_text(text_col),
            _ROUND_TRIP_TYPE,
        ),
    )


def merge_symbols(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Replace adjacent id pairs with ``merged_ids[ranks[pair]]``, lowest rank first and leftmost on ties.

    Symbols are stored in a doubly linked list and candidate merges in a min-heap. Stale heap entries
    are skipped when popped, so a word of n symbols takes O(n log n).
    """
    # A single sentinel marks both ends, since index -1 is also the last element.
    symbols = [*symbols, _TOMBSTONE]
    size = len(symbols)
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    pair_ranks = [*map(ranks.get, pairwise(symbols)), None]
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        right, symbol = next_links[left], merged_ids[rank]
        symbols[left], symbols[right], pair_ranks[right] = symbol, _TOMBSTONE, None
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        next_links[left], prev_links[next_pos] = next_pos, left
        pair_ranks[prev_pos] = rank = ranks.get((symbols[prev_pos], symbol))
        if rank is not None:
            heappush(heap, rank * size + prev_pos)
        pair_ranks[left] = rank = ranks.get((symbol, symbols[next_pos]))
        if rank is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _WordCache(dict):
    """Memoizes a function for short words. The cache is cleared when it reaches its size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, word):
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = result
        return result


class Vocabulary:
    """A BPE vocabulary, loaded once on the driver from a tokenizer file. Each task builds its own lookup tables."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._word_end: str = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._decodes_bytes = spec["decoder"] is not None
        self._text_steps = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return _unpack_token_ids(self._pack(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_mask = (ids >= 0) & (ids < len(self._strings))
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        offsets = offsets - np.searchsorted(np.flatnonzero(~valid_mask), offsets)
        tokens = pa.ListArray.from_arrays(offsets, self._strings.take(ids[valid_mask]))
        joined = pc.binary_join(tokens, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        packed = self._pack(texts)
        ids = _unpack_token_ids(packed)
        fields = [pc.list_value_length(ids).cast(pa.int64()), packed, self.decode(ids)]
        return pa.StructArray.from_arrays(fields, type=_ROUND_TRIP_TYPE)

    def _pack(self, texts: pa.Array) -> pa.Array:
        split = bytes.split if self._word_end else _WORD_BOUNDARY_PATTERN.split
        return pa.array(
            [b"".join(map(self._pack_chunk, split(text))) for text in as_bytes(texts)],
            pa.binary(),
        )

    @cached_property
    def _pack_chunk(self) -> Callable[[bytes], bytes]:
        """Return an encoder for whitespace-delimited chunks. Chunks and words are cached because most repeat."""
        vocab = self._ids
        word_suffix = self._word_end
        special_tokens = self._special
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(self._pairs)
        }
        merged_ids = [vocab[left + right] for left, right in self._pairs]
        preprocessor = Tokenizer.from_str(self._text_steps)
        normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(special_tokens, key=len, reverse=True)
        split_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        # Fast path: skip the slower preprocessing if it keeps ASCII letters as one word and only changes their case.
        normalized_letters = normalize(ascii_letters)
        use_fast_path = normalized_letters.lower() == ascii_letters.lower() and not any(
            map(str.isalpha, special_tokens)
        )
        use_fast_path &= [word for word, _ in pre_tokenize(normalized_letters * 2)] == [
            normalized_letters * 2
        ]
        case_table = (
            bytes.maketrans(ascii_letters.encode(), normalized_letters.encode())
            if use_fast_path
            else None
        )

        @_WordCache
        def word_cache(word: str) -> bytes:
            symbols = [*map(vocab.get, word[:-1]), vocab.get(word[-1] + word_suffix)]
            token_ids = merge_symbols(
                [symbol for symbol in symbols if symbol is not None], ranks, merged_ids
            )
            return struct.pack(f"<{len(token_ids)}I", *token_ids)

        @_WordCache
        def chunk_cache(chunk: bytes) -> bytes:
            if use_fast_path and chunk.isalpha():
                return word_cache[chunk.translate(case_table).decode()]
            packed = []
            for part in split_special(chunk.decode()):
                if part in special_tokens:
                    packed.append(struct.pack("<I", special_tokens[part]))
                else:
                    packed += [
                        word_cache[word] for word, _ in pre_tokenize(normalize(part))
                    ]
            return b"".join(packed)

        return chunk_cache.__getitem__

    @cached_property
    def _strings(self) -> pa.Array:
        """Return a lookup table from token id to decoded bytes."""
        char_to_byte = _byte_alphabet()
        token_bytes = [b""] * (max((self._ids | self._special).values()) + 1)
        for token, token_id in self._ids.items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if self._decodes_bytes
                else token.encode()
            )
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        return pa.array(token_bytes, pa.binary())


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = concat_bytes(packed)
    return pa.ListArray.from_arrays(offsets // _ID_BYTES, pa.array(data.view("<i4")))


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to byte values.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if model.get("type") != "BPE" or not spec["pre_tokenizer"]:
        raise ValueError(
            "The tokenizer file must hold a BPE model and a way to split words"
        )
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if spec["pre_tokenizer"].get("add_prefix_space"):
        unsupported.append("add_prefix_space")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer file uses {', '.join(unsupported)}, which is not supported"
        )

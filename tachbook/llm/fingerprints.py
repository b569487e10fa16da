"""Document fingerprinting based on locally consistent parsing.

A text's bytes are split into phrases, and the phrase hashes are recursively grouped into longer phrases
until a single root remains. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986)
and depend only on a few neighbouring symbols. A passage therefore has the same interior phrases and
hashes in any text and at any offset (Sahinalp and Vishkin, 1994).

A fingerprint is the root hash followed by a MinHash sketch of the phrase hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, substring, try_divide, when

from tachbook.llm.batches import apply_in_chunks, concat_bytes, lengths_to_offsets
from tachbook.llm.columns import sanitize_text

SKETCH_BINS = 64
MIN_PHRASE_BYTES = 10

_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("sketch", ">u2", SKETCH_BINS)])
_PHRASE_TYPE = pa.struct(
    {"level": pa.int64(), "start": pa.int64(), "end": pa.int64(), "name": pa.int64()}
)
# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 colours.
_COIN_TOSS_ROUNDS = 4
# Odd multipliers with well-mixed bits.
_RUN, _CHAIN, _SCRAMBLE = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_SENTINEL_HASH = np.uint64(2**64 - 1)
# Small chunks keep the working arrays in the CPU cache.
_CHUNK_BYTES = 128 * 1024


class _ParseLevel(NamedTuple):
    """The phrases at one parse level of concatenated non-empty texts. ``names`` holds their hashes."""

    names: np.ndarray
    starts: np.ndarray
    text_firsts: np.ndarray


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "fingerprint",
    shortest: int = MIN_PHRASE_BYTES,
) -> DataFrame:
    """Add each text's 136-byte fingerprint as ``output_col``, replacing any existing column of that name.

    The sketch covers the root and all phrases of at least ``shortest`` bytes. A fingerprint depends only
    on the text, so duplicate rows and identical texts share one. Null and empty texts produce all zeros.
    Long texts are not truncated, and an empty input returns no rows.
    """
    compute = partial(_compute_fingerprints, shortest=shortest)
    return docs.withColumn(
        output_col,
        apply_in_chunks(compute, sanitize_text(text), pa.binary(), _CHUNK_BYTES),
    )


def with_phrases(
    docs: DataFrame, text: str = "text", shortest: int = MIN_PHRASE_BYTES
) -> DataFrame:
    """Add ``phrases``: the level, byte span and hash (``name``) of every phrase of at least ``shortest`` bytes.

    Join on ``name`` to locate passages shared between texts. Null and empty texts have no phrases.
    """
    compute = partial(_extract_phrases, shortest=shortest)
    return docs.withColumn(
        "phrases",
        apply_in_chunks(
            compute, sanitize_text(text), pa.list_(_PHRASE_TYPE), _CHUNK_BYTES
        ),
    )


def estimate_jaccard_similarity(left: str, right: str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Equal fingerprints give 1."""
    empty = lit(bytes(2))
    offsets = lit(
        list(
            range(
                _FINGERPRINT_DTYPE["root"].itemsize + 1, _FINGERPRINT_DTYPE.itemsize, 2
            )
        )
    )
    used_bins = F.filter(
        offsets,
        lambda i: (substring(left, i, 2) != empty) | (substring(right, i, 2) != empty),
    )
    mismatched_bins = F.filter(
        offsets, lambda i: substring(left, i, 2) != substring(right, i, 2)
    )
    similarity = 1 - try_divide(size(mismatched_bins), size(used_bins))
    return when(col(left) == col(right), 1.0).otherwise(similarity)


def _compute_fingerprints(texts: pa.Array, shortest: int) -> pa.Array:
    data, offsets = concat_bytes(texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    min_hashes = np.full(len(texts) * SKETCH_BINS, _SENTINEL_HASH)

    def update_sketch(text_indices: np.ndarray, hashes: np.ndarray) -> None:
        np.minimum.at(
            min_hashes,
            text_indices * SKETCH_BINS + (hashes % SKETCH_BINS).astype(np.int64),
            hashes,
        )

    for level in _parse_levels(data, offsets[non_empty]):
        eligible = np.flatnonzero(np.diff(level.starts, append=len(data)) >= shortest)
        update_sketch(
            non_empty[np.searchsorted(level.text_firsts, eligible, "right") - 1],
            level.names[eligible],
        )
        result["root"][non_empty] = level.names[level.text_firsts]
    update_sketch(non_empty, _mix_bits(result["root"][non_empty].astype(np.uint64)))
    result["sketch"] = np.where(
        min_hashes == _SENTINEL_HASH, 0, min_hashes % 65_535 + 1
    ).reshape(-1, SKETCH_BINS)
    return pa.array([record.tobytes() for record in result], pa.binary())


def _extract_phrases(texts: pa.Array, shortest: int) -> pa.Array:
    data, offsets = concat_bytes(texts)
    text_starts = offsets[np.flatnonzero(np.diff(offsets))]
    phrases_by_level = [np.empty((4, 0), np.int64)]
    is_active = np.ones(len(text_starts), bool)
    for level_number, level in enumerate(_parse_levels(data, text_starts), 1):
        ends = np.append(level.starts[1:], len(data))
        phrases = np.stack(
            [
                np.full(len(ends), level_number),
                level.starts,
                ends,
                level.names.view(np.int64),
            ]
        )
        counts = np.diff(level.text_firsts, append=len(ends))
        phrases_by_level.append(
            phrases[:, (ends - level.starts >= shortest) & np.repeat(is_active, counts)]
        )
        is_active = counts > 1
    phrases = np.hstack(phrases_by_level)
    levels, starts, ends, hashes = phrases[:, np.argsort(phrases[1], kind="stable")]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    fields = [
        levels,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
        hashes,
    ]
    list_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, type=_PHRASE_TYPE)
    )


def _parse_levels(data: np.ndarray, text_starts: np.ndarray) -> Iterator[_ParseLevel]:
    """Yield parse levels bottom-up until each text is one phrase. Root hashes are unchanged at later levels."""
    level = _ParseLevel(data, np.arange(len(data)), text_starts)
    while len(data):
        level = _merge_into_phrases(_collapse_runs(level))
        yield level
        if len(level.names) == len(text_starts):
            return


def _collapse_runs(level: _ParseLevel) -> _ParseLevel:
    """Collapse each run of equal symbols into one, because coin tossing requires adjacent symbols to differ."""
    is_start = level.names != np.roll(level.names, 1)
    is_start[level.text_firsts] = True
    splits = np.flatnonzero(is_start)
    repeats = np.diff(splits, append=len(is_start)).view(np.uint64) - 1
    return _ParseLevel(
        level.names[splits] + repeats * _RUN,
        level.starts[splits],
        np.searchsorted(splits, level.text_firsts),
    )


def _merge_into_phrases(level: _ParseLevel) -> _ParseLevel:
    """Split before each local colour maximum and hash the resulting phrases of 2 to about 10 symbols."""
    colours = _compute_colours(level)
    is_start = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_start[level.text_firsts - 1] = is_start[
        (level.text_firsts + 1) % len(is_start)
    ] = False
    is_start[level.text_firsts] = True
    splits = np.flatnonzero(is_start)
    lengths = np.diff(splits, append=len(is_start))

    hashes, offset = level.names[splits], 1
    active = np.flatnonzero(lengths > offset)
    while len(active):
        hashes[active] = _mix_bits(
            (hashes[active] + _RUN) * _CHAIN + level.names[splits[active] + offset]
        )
        offset += 1
        active = active[np.flatnonzero(lengths[active] > offset)]
    return _ParseLevel(
        hashes, level.starts[splits], np.searchsorted(splits, level.text_firsts)
    )


def _compute_colours(level: _ParseLevel) -> np.ndarray:
    """Repeatedly relabel each symbol with the index and value of the lowest bit that differs from its predecessor."""
    labels = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[level.text_firsts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _SCRAMBLE
    return values ^ (values >> 29)

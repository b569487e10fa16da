"""Tokenization and feature extraction for the secret tagger: token shape, context and document features."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tachbook.llm.batches import concat_bytes, lengths_to_offsets


def _build_flag_table(*groups: bytes) -> bytes:
    """Build a lookup table that maps each byte to a bitmask of the groups containing it."""
    return bytes(
        sum(1 << bit for bit, group in enumerate(groups) if byte in group)
        for byte in range(256)
    )


# A token is a run of bytes with any of these flags. The last group holds the non-hexadecimal letters.
_TOKEN_FLAGS = _build_flag_table(
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b"+/_-",
    bytes(range(128, 256)),
    (ascii_lowercase[6:] + ascii_uppercase[6:]).encode(),
)
_CHAR_CLASS_MASK = 0b1111
_GAP_FLAGS = _build_flag_table(
    b" \t", b"\n\r", b"=", b":", b"\"'`", b".", b",;()[]{}<>", b"!#$%&*?@^~|\\"
)
_LENGTH_BOUNDS = (2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 24, 32, 48)
_LENGTH_BANDS = np.digitize(np.arange(_LENGTH_BOUNDS[-1] + 1), _LENGTH_BOUNDS)
_SHAPE_COUNT = 64 * (len(_LENGTH_BOUNDS) + 1)
_WORD_BITS = 16
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LOWER_CASE = np.uint64(0x2020202020202020)
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)

# Cardinality of each categorical feature.
_FEATURE_SIZES = {
    "shape": _SHAPE_COUNT,
    "churn": 8 * _SHAPE_COUNT,
    "prefix": 2**_WORD_BITS,
    "gap_before": 256,
    "gap_after": 256,
    "shape_before": _SHAPE_COUNT,
    "shape_after": _SHAPE_COUNT,
    "word_before": 2**_WORD_BITS,
    "second_word_before": 2**_WORD_BITS,
    "word_after": 2**_WORD_BITS,
    "file": 9 * 64,
}
FEATURE_COUNT = sum(_FEATURE_SIZES.values())


class TokenBatch:
    """A batch of tokenized texts, concatenated in ``data`` with a newline before each text."""

    def __init__(self, texts: pa.Array):
        data, offsets = concat_bytes(
            pc.binary_join_element_wise("", texts.cast(pa.string()), "\n")
        )
        # The padding terminates the last token and keeps eight-byte reads from any token in bounds.
        self._bytes = data.tobytes() + b"\n" * 8
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.text_starts = offsets[:-1] + 1
        self._flags = np.frombuffer(self._bytes.translate(_TOKEN_FLAGS), np.uint8)
        boundaries = np.flatnonzero(np.diff(self._flags != 0)) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self._counts = np.diff(np.searchsorted(self.starts, offsets))
        self.owners = np.repeat(np.arange(len(texts)), self._counts)
        self.is_first = np.diff(self.owners, prepend=-1) != 0

    def features(self) -> np.ndarray:
        """Return feature indices, one row per feature and one column per token. Texts are independent."""
        result = np.empty((len(_FEATURE_SIZES), len(self.starts)), np.int64)
        if len(self.starts):
            values = self._values()
            for row, name, offset in zip(
                result,
                _FEATURE_SIZES,
                lengths_to_offsets(list(_FEATURE_SIZES.values())),
            ):
                np.add(values[name], offset, out=row)
        return result

    def _values(self) -> dict[str, np.ndarray]:
        lengths = self.ends - self.starts
        flags = np.bitwise_or.reduceat(self._flags, self.starts)
        shape = _LENGTH_BANDS.take(lengths, mode="clip") * 64 + flags
        # Random strings switch frequently between lowercase letters, uppercase letters and digits.
        char_classes = self._flags & _CHAR_CLASS_MASK
        transitions = np.flatnonzero(
            (char_classes[1:] != char_classes[:-1])
            & (char_classes[1:] != 0)
            & (char_classes[:-1] != 0)
        )
        transition_rate_bin = (
            8
            * np.bincount(
                np.searchsorted(self.ends, transitions), minlength=len(lengths)
            )
            // lengths
        )
        gap_flags = np.frombuffer(self._bytes.translate(_GAP_FLAGS), np.uint8)
        first_tokens = np.flatnonzero(self.is_first)
        gap_after = np.bitwise_or.reduceat(gap_flags, self.starts)
        gap_after[first_tokens - 1] = 0
        # Hash the lowercased suffix, so that DB_PASSWORD and password map to the same feature.
        suffix_lengths = np.minimum(lengths, 5)
        suffix_hash = self._hashed(
            self.ends - suffix_lengths, suffix_lengths, _LOWER_CASE
        )

        def shift_within_text(values: np.ndarray, shift: int) -> np.ndarray:
            shifted = np.roll(values, shift)
            shifted[first_tokens if shift > 0 else first_tokens - 1] = 0
            return shifted

        return {
            "shape": shape,
            "churn": transition_rate_bin * _SHAPE_COUNT + shape,
            "prefix": self._hashed(self.starts, np.minimum(lengths, 3), np.uint64(0)),
            "gap_before": shift_within_text(gap_after, 1),
            "gap_after": gap_after,
            "shape_before": shift_within_text(shape, 1),
            "shape_after": shift_within_text(shape, -1),
            "word_before": shift_within_text(suffix_hash, 1),
            "second_word_before": shift_within_text(
                shift_within_text(suffix_hash, 1), 1
            ),
            "word_after": shift_within_text(suffix_hash, -1),
            "file": np.repeat(self._file_kinds(gap_after) * 64, self._counts) + flags,
        }

    def _file_kinds(self, gap_flags: np.ndarray) -> np.ndarray:
        """Bin each text by newline and assignment frequency, to distinguish config files and code from prose."""

        def bin_frequency(characters: bytes) -> np.ndarray:
            has_character = gap_flags & sum(characters.translate(_GAP_FLAGS)) != 0
            frequency = np.bincount(
                self.owners[has_character], minlength=len(self._counts)
            ) / np.maximum(self._counts, 1)
            return np.digitize(frequency, (0.1, 0.25))

        return 3 * bin_frequency(b"\n") + bin_frequency(b"=:")

    def _hashed(
        self, starts: np.ndarray, lengths: np.ndarray, case_bits: np.uint64
    ) -> np.ndarray:
        uint64_windows = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        packed_bytes = (uint64_windows[starts] | case_bits) & _PREFIX_MASKS.take(
            lengths
        )
        return (packed_bytes * _SCRAMBLE >> (64 - _WORD_BITS)).view(np.int64)

"""Vectorized tokenization and hashing of words and n-grams, without a Python object per word."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 2**18
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Hash an (items, groups, members) 64-bit integer array to one int64 key per item and group."""
    keys = mix_hash64(np.arange(1, values.shape[1] + 1, dtype=np.uint64))
    for member in range(values.shape[2]):
        keys = mix_hash64(keys + values[:, :, member].view(np.uint64))
    return keys.view(np.int64)


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield batches of UTF-8 texts, sized so that per-word arrays fit in the CPU cache.

    Texts are never split across batches. Nulls become empty byte strings.
    """
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1]) + 256
        if batch_bytes >= _CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class Words:
    """A batch of texts stored in one contiguous buffer and tokenized on ASCII whitespace."""

    joined: bytes
    starts: np.ndarray
    lengths: np.ndarray
    # The words of text t have indices in the range [bounds[t], bounds[t + 1]).
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenize `texts`, padding the buffer so an 8-byte read is safe anywhere in a word."""
        joined = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[0::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            joined,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word after lowercasing ASCII letters."""
        lowercased = self.joined.lower()
        uint64_view = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=(1,))
        prefixes = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix_hash64(prefixes ^ (self.lengths.view(np.uint64) * GOLDEN_GAMMA))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix_hash64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index, start in zip(pending, self.starts[pending], strict=True):
            hashes[index] = xxhash.xxh3_64_intdigest(
                lowercased[start : start + self.lengths[index]]
            )
        return hashes

    def ngrams(self, word_codes: np.ndarray, n: int) -> "Bags":
        """Hash each text's n-grams. A non-empty text shorter than `n` words yields one n-gram."""
        word_counts = np.diff(self.bounds)
        remaining_words = np.repeat(self.bounds[1:], word_counts) - np.arange(
            len(word_codes)
        )
        ngram_hashes = word_codes.copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-offset] += word_codes[offset:] * (
                remaining_words[:-offset] > offset
            )
        is_valid = remaining_words >= n
        is_valid[self.bounds[:-1][word_counts > 0]] = True
        return Bags(
            mix_hash64(ngram_hashes[is_valid]),
            np.maximum(word_counts - n + 1, word_counts > 0),
        )


@dataclass(frozen=True)
class Bags:
    """One multiset of values per text, stored as a flattened ragged array."""

    values: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        """Return a view of each text's values."""
        offsets = [0, *np.cumsum(self.sizes).tolist()]
        return [self.values[start:end] for start, end in pairwise(offsets)]

    def distinct(self) -> "Bags":
        """Return a copy with each text's values sorted and deduplicated."""
        sorted_bags = Bags(self.values.copy(), self.sizes)
        for values in sorted_bags.each():
            values.sort()
        values = sorted_bags.values
        text_indices = self.owners()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (values[1:] != values[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return Bags(
            values[is_first],
            np.bincount(text_indices[is_first], minlength=len(self.sizes)),
        )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

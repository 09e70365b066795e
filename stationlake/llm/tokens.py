"""Vectorized tokenization and hashing of text batches in a task, with no Python object per token."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels process this much text at a time, which bounds memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD = 256

# Matches Han and kana characters (one token each) or non-ASCII separators.
_NON_ASCII_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across tasks."""
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about ``CHUNK_BYTES``. Rows stay whole, even oversized ones."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace, without normalization."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return Tokens(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def tokenize_words(
    texts: pa.Array, punctuation: dict[str, str] | None = None
) -> Tokens:
    """Tokenize texts into lowercase alphanumeric words.

    :param punctuation: Maps each punctuation mark to keep as a token to the ASCII characters that
        are normalized to it.
    """
    table = bytearray(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    )
    for mark, characters in (punctuation or {}).items():
        for character in characters:
            table[ord(character)] = ord(mark)
    data, offsets = to_utf8_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_BOUNDARY_PATTERN, r" \1 "
        )
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(table))
    normalized = pa.LargeStringArray.from_buffers(len(texts), *buffers)
    for mark in punctuation or ():
        normalized = pc.replace_substring(normalized, mark, f" {mark} ")
    return split_on_whitespace(normalized)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, ngram_sizes: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram, given its start index and size."""
    result = np.zeros(len(starts), np.uint64)
    for step in range(np.max(ngram_sizes, initial=0)):
        updated = mix64(result + hashes.take(starts + step, mode="clip"))
        result = np.where(step < ngram_sizes, updated, result)
    return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous group lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_groups(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within it, given contiguous group lengths."""
    groups = np.repeat(np.arange(len(lengths)), lengths)
    return groups, np.arange(len(groups)) - lengths_to_offsets(lengths)[groups]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. On integers this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)

"""Hashes of words and word sequences, computed over whole Arrow text columns.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``. Hashes
are 64-bit and depend on the words alone, so tasks on different machines agree.
All arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; longer texts are read in several pieces.
PIECE = 1 << 20
#: Bytes of text whose hashes are held at a time.
SLICE = 4 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)``."""
    held = _POWERS.get(int(base))
    if held is None or len(held) < n:
        held = np.full(max(n, PIECE + 1), base, np.uint64)
        held[0] = 1
        held = _POWERS[int(base)] = np.cumprod(held, dtype=np.uint64)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[_SPACES] = 0
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE`` bytes of text, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        part = np.cumsum(sizes) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the joined bytes of texts; no word spans two texts."""
    inside = _IS_WORD[data]
    # A bound lies before byte i if the bytes around it differ, or if a text starts there.
    start, end = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    start[:-1], end[1:] = inside, inside
    changed = start != end
    start &= changed
    end &= changed
    cut = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    cut = cut[inside[cut] & inside[cut - 1]]
    start[cut] = end[cut] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def word_hashes(texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word."""
    data, at = text_bytes(texts)
    starts, _ = word_bounds(data, at)
    hashes = np.zeros(len(starts), np.uint64)
    values = _VALUES[lower]
    done = 0
    while done < len(starts):
        begin = starts[done]
        until = max(int(np.searchsorted(starts, begin + PIECE)), done + 1)
        end = starts[until] if until < len(starts) else len(data)
        if until < len(starts) and end - begin > PIECE and until > done + 1:
            until -= 1
            end = starts[until]
        weighted = values[data[begin:end]] * _powers(_STEP, end - begin)
        local = starts[done:until] - begin
        sums = np.add.reduceat(weighted, local)
        hashes[done:until] = sums * _powers(_STEP_INVERSE, int(local[-1]) + 1)[local]
        done = until
    return mix(hashes), np.searchsorted(starts, at)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; empty if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_STEP, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_STEP_INVERSE, n))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, min(length, len(words))))

"""Vectorised text helpers used inside Arrow tasks: words, their 64-bit hashes and n-gram hashes.

A word is a run of bytes other than space and the controls tab to carriage return. Texts are UTF-8
bytes; white space in the sense used here is a single byte and never part of a longer character, so
no decoding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        grown = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers[:] = grown
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in a text's bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    np.logical_not(SPACES[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; equal bytes have equal hashes wherever they stand."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of n words; empty when there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for k in range(1, n):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (sorting beats np.unique on short integer arrays)."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct n-word shingles; a shorter text is one shingle, one without words none."""
    if not len(words):
        return words
    return distinct(ngram_hashes(words, min(n, len(words))))


def as_bytes(value: bytes | None, lower: bool = False) -> np.ndarray:
    """One text's bytes as an array; a null text is empty."""
    data = np.frombuffer(value or b"", np.uint8)
    return LOWER[data] if lower else data


def blocks(column: pa.Array | pa.ChunkedArray, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``size`` bytes, each joined with a line feed after every text.

    Yields (first row, end row, bytes, positions where each text starts, and the end). A text is never
    cut, so a run holds at least one whole text. Null texts are empty.
    """
    texts = column.cast(pa.large_binary()).to_pylist()
    first, held = 0, 0
    for row, text in enumerate(texts, 1):
        held += len(text or b"")
        if held >= size or row == len(texts):
            part = [t or b"" for t in texts[first:row]]
            starts = np.zeros(len(part) + 1, np.int64)
            np.cumsum([len(t) + 1 for t in part], out=starts[1:])
            yield first, row, np.frombuffer(b"\n".join(part) + b"\n", np.uint8), starts
            first, held = row, 0


def portions(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of ``text`` each, to bound what is held at once."""
    total = np.cumsum([len(value.as_buffer()) if value.is_valid else 0 for value in batch["text"]])
    edges = np.flatnonzero(np.diff(total // size)) + 1 if len(total) else []
    for start, end in zip([0, *edges], [*edges, len(batch)]):
        yield batch.slice(start, end - start)


def word_blocks(column: pa.Array | pa.ChunkedArray, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of ``blocks`` with their words.

    Yields (first row, end row, bytes, word starts, word ends, index of each text's first word, and the end).
    """
    for first, row, data, starts in blocks(column, size):
        begins, ends = word_bounds(data)
        yield first, row, data, begins, ends, np.searchsorted(begins, starts)


def joined_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, firsts: np.ndarray, keep: np.ndarray) -> list[bytes]:
    """Every text's kept words, joined by one space; arguments as ``word_blocks`` yields them."""
    kept = np.flatnonzero(keep)
    # In a block a byte of white space follows every word; it becomes the space before the text's next kept word.
    text = np.searchsorted(firsts, kept, side="right")
    spaced = np.append(text[1:] == text[:-1], False)[: len(kept)]
    change = np.zeros(len(data) + 2, np.int8)
    change[begins[kept]] += 1
    change[ends[kept] + spaced] -= 1
    inside = np.cumsum(change[:-2], dtype=np.int8) > 0
    bytes_ = data.copy()
    bytes_[ends[kept][spaced]] = 0x20
    counts = np.concatenate([[0], np.cumsum(inside)])
    edges = counts[np.append(begins, len(data))[firsts]]
    out = bytes_[inside].tobytes()
    return [out[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]

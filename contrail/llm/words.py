"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words.

A word is a run of bytes other than space and the ASCII controls 9 to 13; A-Z
count as a-z. Texts are taken in blocks of whole texts, so memory follows the
longest text and not the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(STEP) + np.uint64(seed)) | np.uint64(1)


LOWER = np.arange(256)
LOWER[65:91] += 32
BYTE_VALUE = constants(256, 7)[LOWER]
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_of_step(n: int) -> list[np.ndarray]:
    """Powers 0 to n - 1 at least of the byte step and of its inverse."""
    if len(powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((STEP, UNSTEP)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            powers[k] = np.cumprod(steps)
    return powers


@dataclass
class Block:
    """Words of texts ``first`` to ``first + len(ptr) - 2`` of a column.

    Text ``i`` of the block has the words ``ptr[i]:ptr[i + 1]``; word ``w`` takes
    the bytes ``starts[w]:ends[w]`` of ``data``, and text ``i`` begins at byte
    ``text_at[i]``.
    """

    first: int
    ptr: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_at: np.ndarray
    data: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of ``texts`` (null counts as empty), about ``limit`` bytes at a time."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first]: offsets[last]]
        text_at = offsets[first: last + 1] - offsets[first]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = IS_WORD[part]
        begins = np.zeros(len(part) + 1, bool)
        begins[text_at] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | begins[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | begins[1:])) + 1
        forward, back = powers_of_step(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[part] * forward[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * back[starts])
        yield Block(first, np.searchsorted(starts, text_at), hashes, starts, ends, text_at, part)
        first = last


def shingles(hashes: np.ndarray, ptr: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words of each text, and where each text's begin.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.diff(ptr)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    if not len(hashes):
        return hashes, np.zeros(len(ptr), np.int64)
    weights = constants(words + 1, 11)
    runs = np.zeros(len(hashes), np.uint64)
    full = len(hashes) - words + 1
    for j in range(words if full > 0 else 0):
        runs[:full] += hashes[j: j + full] * weights[j]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        total = counts[short].astype(np.uint64) * weights[words]
        for j in range(words - 1):
            at = np.minimum(ptr[short] + j, len(hashes) - 1)
            total += np.where(counts[short] > j, hashes[at] * weights[j], np.uint64(0))
        runs[ptr[short]] = total
    edges = np.zeros(len(hashes) + 1, np.int64)
    some = counts > 0
    edges[ptr[:-1][some]] += 1
    np.subtract.at(edges, (ptr[:-1] + sizes)[some], 1)
    return mix(runs[np.cumsum(edges[:-1]) > 0]), np.concatenate([[0], np.cumsum(sizes)])

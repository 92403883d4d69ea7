"""Words of whole Arrow text columns, cut and hashed with array operations.

A batch of texts is one run of bytes. Every byte has a class: 0 separates,
any other class forms words, and a word ends where the class changes or its
text ends. All patterns used here only look at ASCII, so UTF-8 bytes from
128 up simply belong to a class of their own choosing and no text needs
decoding. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the working memory of a long text.
PIECE_BYTES = 1 << 18

#: Bytes of text that `in_parts` puts together; a longer text is a part of its own.
PART_BYTES = 1 << 22

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x100000001B3
_MASK = (1 << 64) - 1


def byte_classes(separators: bytes) -> np.ndarray:
    """One class for every byte but `separators`."""
    classes = np.ones(256, dtype=np.uint8)
    classes[list(separators)] = 0
    return classes


#: Words between white space: `[^\x20\x09-\x0D]+`.
SPACED = byte_classes(b" \t\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words(NamedTuple):
    """Words of a batch: byte positions, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> slice:
        """The positions of one text's words."""
        return slice(self.first[text], self.first[text + 1])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's offset among them; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in parts of a few megabytes, so that a batch of long texts needs no more memory."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, side="right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def _powers(longest: int) -> np.ndarray:
    powers = np.full(longest, _BASE, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def hashed_words(texts: pa.Array | pa.ChunkedArray, classes: np.ndarray = SPACED) -> Words:
    """All words of all texts, A-Z read as a-z. Equal words have equal hashes in every batch."""
    data, offsets = text_bytes(texts)
    data = LOWER_ASCII[data]
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(len(data), at + PIECE_BYTES)
        if to < len(data):
            to = _last_break(data, offsets, classes, at, to)
        kind = classes[data[at:to]]
        new = np.ones(len(kind), dtype=bool)
        new[1:] = kind[1:] != kind[:-1]
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)]
        new[inside - at] = True
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(kind))
        length = end - begin
        place = np.arange(len(kind)) - np.repeat(begin, length)
        terms = (data[at:to].astype(np.uint64) + np.uint64(1)) * _powers(int(length.max()))[place]
        wanted = kind[begin] != 0
        starts.append(begin[wanted] + at)
        ends.append(end[wanted] + at)
        hashes.append(mix(np.add.reduceat(terms, begin)[wanted]))
        at = to
    starts = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    return Words(
        data,
        starts,
        np.concatenate(ends) if ends else starts,
        np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64),
        np.searchsorted(starts, offsets),
    )


def _last_break(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, at: int, to: int) -> int:
    """The last place up to `to` where no word is cut; beyond it where a single word fills the piece."""
    while True:
        kind = classes[data[at:to]]
        breaks = np.flatnonzero(kind[1:] != kind[:-1])
        text = offsets[np.searchsorted(offsets, to, side="right") - 1]
        found = max(at + breaks[-1] + 1 if len(breaks) else at, text)
        if found > at:
            return int(found)
        if to == len(data):
            return to
        to = min(len(data), to + PIECE_BYTES)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; fewer words make one run, none make none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(mix(runs))

"""Sampled suffixes of texts, for the search of repeated passages.

Every stretch of `depth` bytes is represented by one of its suffixes, the one whose first
BLOCK_BYTES bytes have the smallest hash in the stretch. The choice depends on the stretch
alone, so equal stretches are represented by equal suffixes at the same distance. Neighbouring
stretches mostly share their suffix and form a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

BLOCK_BYTES = 128
SLICE_BYTES = 1 << 20  # bytes worked on at once; longer texts are cut into overlapping slices
_PLACE = np.uint64((1 << 22) - 1)
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the base and of its inverse modulo 2^64."""
    values = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, dtype=np.uint64)
    size = 2 * SLICE_BYTES + 4096
    up, down = (np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return values, up, down


class Hashes:
    """Hash of any stretch of `data`, from running sums. Equal stretches have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        values, up, self.down = _tables()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        return (mixed ^ mixed >> np.uint64(32)) * _MIX


def slices(texts: list[bytes], depth: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, offset, bytes) in groups of about SLICE_BYTES. Every stretch lies in exactly one slice."""
    group: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - depth + 1, SLICE_BYTES):
            part = text[offset:offset + SLICE_BYTES + depth - 1]
            group.append((i, offset, part))
            size += len(part)
            if size >= SLICE_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(texts: list[bytes], depth: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring stretches with the same suffix, over all texts.

    text: number of the text; first: start of the first stretch; stretches: how many there are;
    block: hash of the suffix's first bytes; whole: hash of all bytes that the run covers.
    """
    found: dict[str, list[np.ndarray]] = {name: [] for name in ("text", "first", "stretches", "block", "whole")}
    for group in slices(texts, depth):
        data = np.frombuffer(b"".join([part for _, _, part in group]), dtype=np.uint8)
        sizes = np.array([len(part) for _, _, part in group])
        ends = np.cumsum(sizes)
        hashes = Hashes(data)
        places = np.arange(len(data) - BLOCK_BYTES + 1)
        blocks = hashes.of(places, places + BLOCK_BYTES)
        least = _sliding_minimum(blocks & ~_PLACE | places.astype(np.uint64), depth - BLOCK_BYTES + 1)
        starts = np.flatnonzero(np.repeat(ends, sizes)[:len(least)] >= np.arange(len(least)) + depth)
        suffix = (least[starts] & _PLACE).astype(np.int64)
        opens = np.flatnonzero(np.diff(suffix, prepend=-1))
        first = starts[opens]
        count = np.diff(np.append(opens, len(starts)))
        owner = np.searchsorted(ends, first, side="right")
        shift = np.array([offset for _, offset, _ in group]) - (ends - sizes)
        found["text"].append(np.array([i for i, _, _ in group])[owner])
        found["first"].append(first + shift[owner])
        found["stretches"].append(count)
        found["block"].append(blocks[suffix[opens]])
        found["whole"].append(hashes.of(first, first + count + depth - 1) + count.astype(np.uint64))
    kinds = {"block": np.uint64, "whole": np.uint64}
    return {name: np.concatenate(own) if own else np.zeros(0, dtype=kinds.get(name, np.int64)) for name, own in found.items()}


def stretch_hashes(text: bytes, first: int, count: int, depth: int) -> np.ndarray:
    """Hashes of `count` neighbouring stretches from `first` on."""
    starts = np.arange(count)
    return Hashes(np.frombuffer(text[first:first + count + depth - 1], dtype=np.uint8)).of(starts, starts + depth)

"""Static range asymmetric numeral system (rANS) over arrays of token ids.

One frequency table serves all blocks of a segment. A block is coded by ``LANES`` interleaved
states and holds ``INTERVALS`` checkpoints: the states and the number of words before them, so that
every interval of every block can be decoded on its own. All blocks are coded side by side as
numpy vectors.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 32
STEPS = 256  # per interval
INTERVALS = 8
BLOCK = LANES * STEPS * INTERVALS
#: Frequencies sum to 2 ** SCALE; a vocabulary may have as many ids.
SCALE = 20
#: States are kept in [LOW, LOW << 32) by moving 32-bit words out and in.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
BITS = np.uint64(SCALE)


class Segment(NamedTuple):
    """Coded ids; all fields but ``n`` are little-endian arrays."""

    n: int
    symbols: bytes  # uint32: ids that occur, ascending
    frequencies: bytes  # uint32, for each symbol
    states: bytes  # uint64: block, interval, lane
    word_counts: bytes  # uint32: block, interval
    words: bytes  # uint32
    checksums: bytes  # uint32: crc32 of each block's ids


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of 2 ** SCALE in proportion to positive counts, each at least 1."""
    free = (1 << SCALE) - len(counts)
    if free < 0:
        raise ValueError(f"more than {1 << SCALE} distinct ids")
    shares = 1 + (counts * (free / counts.sum())).astype(np.int64)
    shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
    return shares


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in order, the place of each id among them, and their counts; without sorting where ids are small."""
    if ids.max() >= 1 << 24:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), dtype=np.int32)
    place[symbols] = np.arange(len(symbols))
    return symbols.astype(ids.dtype), place[ids], counts[symbols]


def encode(ids: np.ndarray) -> Segment:
    """Code at least one id (unsigned 32-bit)."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[0], dtype=np.uint32)
    padded[: len(ids)] = ids
    symbols, rank, counts = _ranked(padded)
    share = frequencies(counts)
    start = (np.cumsum(share) - share).astype(np.uint64)
    share = share.astype(np.uint64)
    rank = rank.reshape(blocks, STEPS * INTERVALS, LANES)

    state = np.full((blocks, LANES), LOW, dtype=np.uint64)
    states = np.empty((blocks, INTERVALS, LANES), dtype=np.uint64)
    words = np.empty(rank.shape, dtype=np.uint32)
    moved = np.empty(rank.shape, dtype=bool)
    for step in range(STEPS * INTERVALS - 1, -1, -1):
        f, s = share[rank[:, step]], start[rank[:, step]]
        full = state >= f << np.uint64(63 - SCALE)
        words[:, step], moved[:, step] = state, full  # the low 32 bits
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << BITS) + (state - whole * f) + s
        if step % STEPS == 0:
            states[:, step // STEPS] = state
    return Segment(
        len(ids), symbols.astype("<u4").tobytes(), share.astype("<u4").tobytes(), states.astype("<u8").tobytes(),
        moved.reshape(blocks, INTERVALS, -1).sum(axis=2).astype("<u4").tobytes(), words[moved].astype("<u4").tobytes(),
        np.array([zlib.crc32(b.astype("<u4").tobytes()) for b in padded.reshape(blocks, BLOCK)], dtype="<u4").tobytes())


def decode(segment: Segment) -> np.ndarray:
    """The coded ids; a block whose checksum differs is an error."""
    symbols, share = np.frombuffer(segment.symbols, "<u4"), np.frombuffer(segment.frequencies, "<u4").astype(np.uint64)
    start = np.cumsum(share) - share
    rank_of = np.repeat(np.arange(len(share), dtype=np.int32), share.astype(np.int64))
    state = np.frombuffer(segment.states, "<u8").reshape(-1, LANES)
    counts = np.frombuffer(segment.word_counts, "<u4").astype(np.int64)
    words = np.append(np.frombuffer(segment.words, "<u4"), 0).astype(np.uint64)
    at = np.cumsum(counts) - counts
    out = np.empty((len(state), STEPS, LANES), dtype=np.uint32)
    for step in range(STEPS):
        slot = state & np.uint64((1 << SCALE) - 1)
        rank = rank_of[slot]
        out[:, step] = symbols[rank]
        state = share[rank] * (state >> BITS) + slot - start[rank]
        short = state < LOW
        order = np.cumsum(short, axis=1)
        next_word = words[np.minimum(at[:, None] + order - 1, len(words) - 1)]
        state = np.where(short, state << WORD | next_word, state)
        at = at + order[:, -1]
    found = out.reshape(-1, BLOCK)
    sums = np.array([zlib.crc32(b.astype("<u4").tobytes()) for b in found], dtype="<u4")
    if sums.tobytes() != segment.checksums:
        raise ValueError("a block's checksum differs from that of its ids")
    return found.reshape(-1)[: segment.n]

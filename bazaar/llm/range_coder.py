"""An adaptive range coder for token ids that works on many blocks side by side.

A frame of ids is cut into blocks of BLOCK_IDS. Each block starts with an empty model, is coded
on its own and carries a checksum. All blocks of a frame advance together, one id per step, so
that a step is a few dozen numpy operations over all of them.

Three predictions are mixed. Order 2 and order 1 name the id that last followed the same two
ids or the same id in the block, and remember how often in a row they were right. Order 0 is the
frame's frequency table. Each pair of such records gives the three orders their shares of the
coder's interval, as measured over the frame. An id that neither order names is coded within
order 0's share.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
SLOT_BITS = 9  # contexts remembered by a block, for each order
SHARE_BITS = 12
MOST_IDS = 1 << 19  # different ids in one frame, above the size of any common vocabulary
_HALF, _LOW = np.uint64(32), np.uint64((1 << 32) - 1)
_LEAST = np.uint64(1 << 32)
_HEADER = struct.Struct("<III")


class _Model:
    """What orders 1 and 2 predict in `blocks` blocks. Ids are places in the frame's table, from 1; each is kept as id * 4 + record."""

    def __init__(self, blocks: int):
        self.base = np.arange(blocks, dtype=np.int64) << SLOT_BITS
        self.named1, self.named2 = np.zeros(blocks << SLOT_BITS, dtype=np.int32), np.zeros(blocks << SLOT_BITS, dtype=np.int32)
        self.slot1, self.slot2 = self.base, self.base
        self.before = np.zeros(blocks, dtype=np.int64)

    def predict(self, n: int) -> np.ndarray:
        """Look up both predictions of the first `n` blocks; returns the pair of records, from 0 to 15."""
        self.slot1, self.slot2 = self.slot1[:n], self.slot2[:n]
        self.value1, self.value2 = self.named1.take(self.slot1, mode="clip"), self.named2.take(self.slot2, mode="clip")
        self.record1, self.record2 = self.value1 & 3, self.value2 & 3
        return (self.record2 << 2) + self.record1

    def update(self, ids: np.ndarray, right1: np.ndarray, right2: np.ndarray) -> None:
        """Learn the ids (times 4) that came, given which predictions were right."""
        self.named1[self.slot1] = ids + np.minimum(self.record1 + 1, 3) * right1
        self.named2[self.slot2] = ids + np.minimum(self.record2 + 1, 3) * right2
        mixed = ids.astype(np.int64) * 40503
        n, mask = len(ids), (1 << SLOT_BITS) - 1
        self.slot1 = (mixed >> 7 & mask) + self.base[:n]
        self.slot2 = (mixed + self.before[:n] * 7 >> 8 & mask) + self.base[:n]
        self.before = mixed


def _id_bits(n: int) -> int:
    """Precision of a table of `n` ids: 16 to 20 bits, so that at least half of it follows their counts."""
    return max(16, (n - 1).bit_length() + 1)


def _scaled(counts: np.ndarray, total: int) -> np.ndarray:
    """Counts, scaled along the last axis to a sum of `total` with none at zero."""
    out = 1 + counts * (total - counts.shape[-1]) // np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    most = out.argmax(axis=-1)[..., None]
    np.put_along_axis(out, most, np.take_along_axis(out, most, -1) + total - out.sum(axis=-1, keepdims=True), -1)
    return out


def _shift(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose interval has become narrow, and the 32 bits that each of them settles.

    An interval that straddles two values of these bits is cut to the lower one.
    """
    at = np.flatnonzero(width < _LEAST)
    own, wide = low[at], width[at]
    rest = _LEAST - (own & _LOW)
    width[at] = np.minimum(wide, rest) << _HALF
    low[at] = own << _HALF
    return at, own >> _HALF


def _lengths(total: int) -> np.ndarray:
    blocks = -(-total // BLOCK_IDS)
    lengths = np.full(blocks, BLOCK_IDS, dtype=np.int64)
    if blocks:
        lengths[-1] = total - BLOCK_IDS * (blocks - 1)
    return lengths


def _table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The frame's different ids, how often each occurs, and each id's place among them."""
    if int(ids.max()) < 1 << 22:
        every = np.bincount(ids)
        table = np.flatnonzero(every)
        places = np.zeros(len(every), dtype=np.int32)
        places[table] = np.arange(len(table))
        return table, every[table], places[ids]
    table, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    return table, counts, places


def encode(ids: np.ndarray) -> bytes:
    """One frame of unsigned 32-bit ids. It may hold at most MOST_IDS different ids."""
    lengths = _lengths(len(ids))
    blocks = len(lengths)
    if not blocks:
        return _HEADER.pack(0, 0, 0)
    table, counts, places = _table(ids)
    if len(table) > MOST_IDS:
        raise ValueError("too many different ids for one frame")
    padded = np.zeros(blocks * BLOCK_IDS, dtype=np.int32)
    padded[:len(ids)] = places
    padded += 1
    del places
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    del padded  # large, and coding needs memory of its own
    width_at = lambda step: blocks if step < lengths[-1] else blocks - 1

    # First what the orders predict, which tells how much to trust them.
    model, records = _Model(blocks), np.zeros(steps.shape, dtype=np.uint8)  # pair of records * 4 + the order that was right
    for step in range(int(lengths[0])):
        n = width_at(step)
        pair, current = model.predict(n), steps[step, :n] << 2
        right1, right2 = (model.value1 ^ current) < 4, (model.value2 ^ current) < 4
        records[step, :n] = (pair << 2) + np.where(right2, 0, 2 - right1)
        model.update(current, right1, right2)
    used = np.bincount(records[:lengths[-1]].ravel(), minlength=64) + np.bincount(records[lengths[-1]:, :blocks - 1].ravel(), minlength=64)
    shares = _scaled(used.reshape(16, 4)[:, :3], 1 << SHARE_BITS)
    bits = _id_bits(len(table))
    sizes = _scaled(counts.astype(np.int64), 1 << bits)
    return _code(ids, steps, records, lengths, width_at, table, sizes, shares, bits)


def _code(ids, steps, records, lengths, width_at, table, sizes, shares, bits) -> bytes:
    blocks = len(lengths)
    begin, share = (np.zeros(64, dtype=np.uint64) for _ in range(2))
    begin.reshape(16, 4)[:, :3], share.reshape(16, 4)[:, :3] = np.cumsum(shares, axis=1) - shares, shares
    # Place 0 stands for an id that an order has named: it takes the whole share.
    size = np.concatenate(([1 << bits], sizes)).astype(np.uint64)
    start = np.concatenate(([0], np.cumsum(sizes) - sizes)).astype(np.uint64)
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, (1 << 64) - 1, dtype=np.uint64)
    owners, words = [], []
    share_bits, id_bits = np.uint64(SHARE_BITS), np.uint64(bits)
    for step in range(int(lengths[0])):
        n = width_at(step)
        record = records[step, :n].astype(np.int64)
        place = steps[step, :n] * (record & 2 > 0)
        part = width[:n] >> share_bits
        low[:n] += part * begin.take(record, mode="clip")
        part = part * share.take(record, mode="clip") >> id_bits
        low[:n] += part * start.take(place, mode="clip")
        width[:n] = part * size.take(place, mode="clip")
        at, settled = _shift(low[:n], width[:n])
        owners.append(at)
        words.append(settled)
    for settled in (low >> _HALF, low & _LOW):
        owners.append(np.arange(blocks))
        words.append(settled)
    owner = np.concatenate(owners).astype(np.uint16 if blocks <= 1 << 16 else np.uint32)
    payload = np.concatenate(words).astype("<u4")[np.argsort(owner, kind="stable")]
    sums = [zlib.crc32(ids[i:i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    head = zlib.compress(b"".join(np.asarray(part).astype("<u4").tobytes() for part in (
        shares.ravel(), np.diff(table, prepend=0), sizes, np.bincount(owner, minlength=blocks), sums)), 1)
    return _HEADER.pack(len(ids), len(table), len(head)) + head + payload.tobytes()


def decode(frame: bytes) -> np.ndarray:
    """The ids of a frame. Raises ValueError if its tables can't be read or a block doesn't match its checksum."""
    total, n_table, n_head = _HEADER.unpack_from(frame)
    if not total:
        return np.zeros(0, dtype=np.uint32)
    lengths, bits = _lengths(total), _id_bits(n_table)
    blocks = len(lengths)
    try:
        head = np.frombuffer(zlib.decompress(frame[_HEADER.size:_HEADER.size + n_head]), dtype="<u4")
    except zlib.error as error:
        raise ValueError("the frame's tables are damaged") from error
    shares, gaps, sizes, counts, sums = np.split(head.astype(np.int64), np.cumsum([48, n_table, n_table, blocks]))
    table = np.cumsum(gaps).astype(np.uint32)
    ends = np.cumsum(shares.reshape(16, 3), axis=1).astype(np.uint64)
    end2, end1 = ends[:, 0].copy(), ends[:, 1].copy()
    size, start = sizes.astype(np.uint64), (np.cumsum(sizes) - sizes).astype(np.uint64)
    id_at = np.repeat(np.arange(n_table, dtype=np.int32), sizes)
    words = np.concatenate((np.frombuffer(frame, dtype="<u4", offset=_HEADER.size + n_head), np.zeros(2, dtype="<u4"))).astype(np.uint64)
    at = np.cumsum(counts) - counts
    code = words[at] << _HALF | words[at + 1]  # how far the coded value lies above the interval's start
    at += 2
    model = _Model(blocks)
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, (1 << 64) - 1, dtype=np.uint64)
    steps = np.zeros((BLOCK_IDS, blocks), dtype=np.int32)
    share_bits, id_bits, last = np.uint64(SHARE_BITS), np.uint64(bits), np.uint64((1 << bits) - 1)
    for step in range(int(lengths[0])):
        n = blocks if step < lengths[-1] else blocks - 1
        pair = model.predict(n)
        part = width[:n] >> share_bits
        first, second = part * end2.take(pair, mode="clip"), part * end1.take(pair, mode="clip")
        own = code[:n]
        by0, by1 = own >= second, own >= first
        begin = first * by1
        wide = np.where(by1, second - first, first)
        current = np.where(by1, model.value1, model.value2) & -4
        plain = np.flatnonzero(by0)
        base = second[plain]
        inner = (part[plain] << share_bits) - base >> id_bits
        place = id_at.take(np.minimum((own[plain] - base) // inner, last).astype(np.int64), mode="clip")
        begin[plain] = base + inner * start.take(place, mode="clip")
        wide[plain] = inner * size.take(place, mode="clip")
        current[plain] = place + 1 << 2
        named = ~by0
        wide = np.where(named, wide >> id_bits << id_bits, wide)
        low[:n] += begin
        code[:n] -= begin
        width[:n] = wide
        model.update(current, (model.value1 ^ current) < 4, (model.value2 ^ current) < 4)
        steps[step, :n] = current
        ready, _ = _shift(low[:n], width[:n])
        code[ready] = code[ready] << _HALF | words.take(at[ready], mode="clip")  # damaged blocks may ask for more
        at[ready] += 1
    ids = table[np.maximum((steps.T.reshape(-1)[:total] >> 2) - 1, 0)]
    for i in range(blocks):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4").tobytes()) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    return ids

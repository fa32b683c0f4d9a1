"""A range coder for token ids that mixes adaptive predictions of order 0 to 2.

Ids are cut into blocks that are coded side by side: one step codes one id of every
block with array operations. Each block starts from the same fixed state and has a
checksum, so it can be decoded, or found damaged, without the others.

What the id after one or two known ids was last time is the guess of order 1 or 2.
How often such guesses held, by how often they held before, gives their weights in
the mix; the rest goes to order 0, the ids' frequencies in the whole segment.
"""

from __future__ import annotations

import json
import zlib

import numpy as np

MAGIC = b"IDRC1\n"
#: Blocks are as long as lets some thousands run side by side, within these limits.
MIN_BLOCK, MAX_BLOCK, BLOCKS = 256, 1024, 4096

_SHARE_BITS, _FREQUENCY_BITS = 8, 20  # weights sum to 2**8, frequencies of order 0 to 2**20
_TOTAL_BITS = np.uint64(_SHARE_BITS + _FREQUENCY_BITS)
_WORD = np.uint64(32)
_LOW = np.uint64(2**32 - 1)
_SLOTS = 256, 256  # places for guesses of order 1 and 2 in each block

#: The next trust in a guess that failed, for each trust so far, and then in one that held.
_TRUST = np.array([0, 0, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], np.int32)


class _Guesses:
    """Guesses of order 1 and 2 for the next id of every block, as two rows, and their weights.

    A guess has a trust from 0 to 7, which grows each time it holds and halves when it
    fails. Each block keeps a record of how often guesses of each trust held.
    """

    def __init__(self, blocks: int):
        lanes = np.arange(blocks, dtype=np.int32)
        self._base = np.stack([lanes * _SLOTS[0], blocks * _SLOTS[0] + lanes * _SLOTS[1]])
        self._table = np.zeros(blocks * sum(_SLOTS), np.int32)
        self._record = np.tile(np.linspace(1000, 60000, 8).astype(np.int32), 2 * blocks)
        self._lanes = np.arange(2 * blocks, dtype=np.int32).reshape(2, blocks) * 8
        self._last = self._before = np.zeros(blocks, np.int32)

    def next(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids guessed, their weights, and the weight of order 0."""
        mixed = self._last * np.int32(40503)
        self._at = self._base.copy()
        self._at[0] += mixed >> 4 & _SLOTS[0] - 1
        self._at[1] += (mixed + self._before * np.int32(30011)) >> 4 & _SLOTS[1] - 1
        known = self._table.take(self._at)
        self._seen, self._trust = known >> 3, known & 7
        self._rate = self._record.take(self._lanes + self._trust)
        shares = self._rate >> 8
        shares[0] = shares[0] * (255 - shares[1]) >> 8
        return self._seen, shares, 256 - shares[0] - shares[1]

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        """``right`` says which guesses hold for ``ids``."""
        self._record[self._lanes + self._trust] = self._rate + ((right * np.int32(65535) - self._rate) >> 4)
        kept = np.where(self._trust > 1, self._seen, ids)
        self._table[self._at] = kept << 3 | _TRUST.take(self._trust + (right << 3))
        self._before, self._last = self._last, ids


def _both(rows: np.ndarray) -> np.ndarray:
    return rows[0] + rows[1]


def _narrow(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose interval is too small to go on; it is cut so that its upper 32 bits are settled."""
    small = np.flatnonzero(size <= _LOW)
    start = low[small]
    size[small] = np.minimum(size[small], _LOW + np.uint64(1) - (start & _LOW))
    return small


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**20; no id that occurs gets 0."""
    total = 1 << _FREQUENCY_BITS
    present = counts > 0
    scaled = np.where(present, 1 + counts * (total - present.sum()) // max(counts.sum(), 1), 0)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled


def encode_ids(ids: np.ndarray) -> bytes:
    """The ids, from 0 up to 2**18, as one segment."""
    n = len(ids)
    length = int(np.clip(-(-n // BLOCKS), MIN_BLOCK, MAX_BLOCK))
    blocks = -(-n // length)
    table = _frequencies(np.bincount(ids)) if n else np.zeros(0, np.int64)
    packed = zlib.compress(table.astype("<u4").tobytes(), 1)
    rows = np.full(blocks * length, ids[-1] if n else 0, np.int32)
    rows[:n] = ids
    rows = rows.reshape(blocks, length)
    below = np.concatenate([[0], np.cumsum(table)]).astype(np.int32)
    table = table.astype(np.int32)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, used = np.zeros((blocks, length + 2), "<u4"), np.zeros(blocks, np.int64)
    guesses = _Guesses(blocks)
    for column in np.ascontiguousarray(rows.T):
        seen, shares, rest = guesses.next()
        right = seen == column
        start = rest * below.take(column) + (_both(shares * (seen < column)) << _FREQUENCY_BITS)
        share = rest * table.take(column) + (_both(shares * right) << _FREQUENCY_BITS)
        size >>= _TOTAL_BITS
        low += start.astype(np.uint64) * size
        size *= share.astype(np.uint64)
        small = _narrow(low, size)
        out[small, used[small]] = low[small] >> _WORD
        used[small] += 1
        low[small] <<= _WORD
        size[small] <<= _WORD
        guesses.learn(column, right)
    lanes = np.arange(blocks)
    out[lanes, used], out[lanes, used + 1] = low >> _WORD, low & _LOW
    used += 2
    words = out[np.arange(length + 2) < used[:, None]].astype("<u4").tobytes()
    sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in rows]
    head = json.dumps({"ids": n, "block": length, "table": len(packed), "table_crc32": zlib.crc32(packed), "words": used.tolist(), "crc32": sums}).encode()
    return MAGIC + len(head).to_bytes(4, "little") + zlib.crc32(head).to_bytes(4, "little") + head + packed + words


def decode_ids(data: bytes, only: list[int] | None = None) -> np.ndarray:
    """The ids of a segment, or of the blocks named in ``only``. Damage raises ValueError."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a segment of coded ids")
    at = len(MAGIC)
    size_head, check = (int.from_bytes(data[at + k : at + k + 4], "little") for k in (0, 4))
    at += 8
    if zlib.crc32(data[at : at + size_head]) != check:
        raise ValueError("the head of a segment of coded ids is damaged")
    head = json.loads(data[at : at + size_head])
    packed = data[at + size_head : at + size_head + head["table"]]
    if zlib.crc32(packed) != head["table_crc32"]:
        raise ValueError("the frequencies of a segment of coded ids are damaged")
    table = np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int32)
    words = np.frombuffer(data, "<u4", offset=at + size_head + len(packed))
    used = np.array(head["words"], np.int64)
    chosen = np.arange(len(used)) if only is None else np.array(only, np.int64)
    length, blocks = head["block"], len(chosen)
    below = np.concatenate([[0], np.cumsum(table)]).astype(np.int32)
    of = np.repeat(np.arange(len(table), dtype=np.int32), table)
    at = (np.cumsum(used) - used)[chosen]
    words = np.concatenate([words, np.zeros(2, "<u4")]).astype(np.uint64)
    code = (words[at] << _WORD) | words[at + 1]  # what has been read, less where the interval begins
    at += 2
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out = np.zeros((length, blocks), np.int32)
    guesses = _Guesses(blocks)
    lanes, top = np.arange(blocks), np.int32(len(table) - 1)
    for step in range(length if blocks else 0):
        seen, shares, rest = guesses.next()
        size >>= _TOTAL_BITS
        value = (code // size).astype(np.int32)
        # Where the guesses' own shares of the interval lie, the smaller id first.
        order = (seen[0] > seen[1]).astype(np.int64)
        more = shares << _FREQUENCY_BITS
        first, second = np.minimum(seen[0], seen[1]), np.maximum(seen[0], seen[1])
        wide = more[order, lanes]
        past_first = value >= rest * below.take(np.minimum(first, top) + 1) + wide
        both = wide + more[1 - order, lanes]
        past_second = value >= rest * below.take(np.minimum(second, top) + 1) + both
        less = value - np.where(past_second, both, past_first * wide)
        found = of.take(less // rest, mode="clip")
        found = np.where(past_first, np.where(past_second, found, np.minimum(found, second)), np.minimum(found, first))
        found = np.where(~past_first & (value >= rest * below.take(first, mode="clip")), first, found)
        found = np.where(past_first & ~past_second & (less >= rest * below.take(second, mode="clip")), second, found)
        right = seen == found
        start = rest * below.take(found) + (_both(shares * (seen < found)) << _FREQUENCY_BITS)
        share = rest * table.take(found) + (_both(shares * right) << _FREQUENCY_BITS)
        start = start.astype(np.uint64) * size
        low += start
        code -= start
        size *= share.astype(np.uint64)
        small = _narrow(low, size)
        low[small] <<= _WORD
        size[small] <<= _WORD
        code[small] = (code[small] << _WORD) | words.take(at[small], mode="clip")
        at[small] += 1
        guesses.learn(found, right)
        out[step] = found
    rows = np.ascontiguousarray(out.T)
    for block, row in zip(chosen, rows, strict=True):
        if zlib.crc32(row.astype("<u4").tobytes()) != head["crc32"][block]:
            raise ValueError(f"block {block} of coded ids is damaged")
    whole = rows.ravel()
    return whole[: head["ids"]] if only is None else whole

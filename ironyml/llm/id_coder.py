"""A range coder for token ids whose model learns as it goes.

A block of ids is cut into equal lanes that are coded side by side: step ``i``
codes the ``i``-th id of every lane with one set of NumPy operations, and the
model then learns from all of them. Three predictions of the next id are
mixed: how often each id occurs (order 0), and the id seen last after the same
one id (order 1) or the same two (order 2). Blocks share nothing, so each can be
read by itself, and a checksum tells whether it is intact.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS = 256
MOST_LANES = 8192
BLOCK_IDS = STEPS * MOST_LANES
MOST_IDS = 1 << 18  # vocabulary size that leaves room for frequencies
_MAGIC = b"IDB1"
_HEADER = struct.Struct("<4sIII")  # magic, number of ids, vocabulary size, checksum of the rest
_COUNT_BITS = 20  # order 0 frequencies add up to at most 2^20
_SHARE = 64  # the three predictions share this many parts of the probability
_BITS = np.uint64(_COUNT_BITS + 6)
_LEAST = np.uint64(1 << 30)  # a lane's range below this moves 32 bits to the output
_DIGIT = np.uint64(32)
_TABLE_BITS = 18


class IdPredictor:
    """Probabilities of every lane's next id, as intervals of 2^26 parts."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.one, self.two = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
        # Guesses with three bits of confidence, by one and by two ids before.
        self.tables = [np.zeros(1 << _TABLE_BITS, np.int32) for _ in range(2)]
        # For each pair of confidences: how often the second, the first or neither table was right.
        self.outcomes = np.ones((128, 3), np.int64)
        self.steps = 0
        self.learn_counts(np.empty(0, np.int64))
        self.learn_shares()

    def learn_counts(self, ids: np.ndarray) -> None:
        self.counts += np.bincount(ids, minlength=len(self.counts))
        room = (1 << _COUNT_BITS) - len(self.counts)
        self.sizes = (1 + self.counts * room // max(1, self.counts.sum())).astype(np.int32)
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)

    def learn_shares(self) -> None:
        """Divide the probability among the predictions by how often each was right."""
        parts = self.outcomes[:, :2] * (_SHARE - 2) // self.outcomes.sum(axis=1, keepdims=True)
        second, first = (parts << _COUNT_BITS).astype(np.int32).T.copy()
        self.shares = (_SHARE - parts.sum(axis=1)).astype(np.int32), first, second

    def look_up(self) -> None:
        """Prepare the predictions for the next id of each lane."""
        shift = np.uint32(32 - _TABLE_BITS)
        mixed = self.one * np.uint32(0x9E3779B1)
        both = (mixed + self.two * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
        self.keys = [(mixed >> shift).astype(np.int64), (both >> shift).astype(np.int64)]
        self.entries = [_picked(table, key) for table, key in zip(self.tables, self.keys)]
        first, second = self.entries
        self.guesses = first >> 3, second >> 3
        state = (second & 7) << 3 | first & 7 | (self.guesses[0] == self.guesses[1]) * np.int32(64)
        self.state = state.astype(np.int64)
        self.by_count, *self.parts = (_picked(share, self.state) for share in self.shares)

    def intervals(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of an id's interval in each lane."""
        starts, sizes = _picked(self.starts, ids) * self.by_count, _picked(self.sizes, ids) * self.by_count
        for guess, part in zip(self.guesses, self.parts):
            starts += part * (guess < ids)
            sizes += part * (guess == ids)
        return starts, sizes

    def index_places(self) -> None:
        """Prepare ``find`` for the current frequencies."""
        self.by_place = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def find(self, places: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold these places."""
        rest, found = places.copy(), []
        for guess, part in zip(self.guesses, self.parts):
            starts, sizes = self.intervals(guess)
            ends = starts + sizes
            found.append((places >= starts) & (places < ends))
            rest -= part * (places >= ends)
        # A place inside a guess's own interval may point anywhere here; the guess replaces it.
        ids = _picked(self.by_place, (rest / self.by_count).astype(np.int64))
        for guess, held in zip(self.guesses, found):
            ids += (guess - ids) * held
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the id that each lane went on with."""
        right = [guess == ids for guess in self.guesses]
        self.steps += 1
        if self.steps % 4 == 1:
            outcome = 2 - np.maximum(right[0], right[1] * np.int8(2))
            self.outcomes += np.bincount(self.state * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
            self.learn_shares()
        fresh = ids << 3
        for table, key, entry, hit in zip(self.tables, self.keys, self.entries, right):
            # A right guess gains confidence; a wrong one loses it, or its place to the new id.
            sure = entry & 7
            wrong = fresh + (entry - 2 - fresh) * (sure > 2)
            table[key] = wrong + (entry + (sure < 7) - wrong) * hit
        self.two, self.one = self.one, ids.astype(np.uint32)


def _picked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return table.take(places, mode="clip")  # faster than indexing


def _quotients(values: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """``values // parts`` by way of floats, faster; quotients stay far below 2^53."""
    found = (values / parts).astype(np.uint64)
    found -= found * parts > values
    return found + ((found + np.uint64(1)) * parts <= values)


def _counts_due(step: int) -> bool:
    """Order 0 frequencies are renewed often at first, then every 32 steps."""
    return step & (step - 1) == 0 or step % 32 == 0


def encode_block(ids: np.ndarray) -> bytes:
    """One block of 1 to ``BLOCK_IDS`` ids, each below ``MOST_IDS``."""
    lanes = -(-len(ids) // STEPS)
    steps = -(-len(ids) // lanes)
    vocabulary = int(ids.max()) + 1
    if vocabulary > MOST_IDS or ids.min() < 0:
        raise ValueError(f"token ids must lie in 0 to {MOST_IDS - 1}")
    rows = np.zeros(lanes * steps, np.int32)
    rows[: len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model = IdPredictor(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 62, np.uint64)
    moved, digits, learnt = [], [], 0
    for step, row in enumerate(rows):
        if step and _counts_due(step):
            model.learn_counts(rows[learnt:step].ravel())
            learnt = step
        model.look_up()
        starts, sizes = model.intervals(row)
        part = width >> _BITS
        low += part * starts.astype(np.uint64)
        width = part * sizes.astype(np.uint64)
        narrow = np.flatnonzero(width < _LEAST)
        moved.append(narrow)
        digits.append(low[narrow] >> np.uint64(30))
        low[narrow] = (low[narrow] & (_LEAST - np.uint64(1))) << _DIGIT
        width[narrow] <<= _DIGIT
        model.learn(row)
    # The shortest number inside the last interval ends each lane.
    moved.append(np.arange(lanes))
    digits.append((low + _LEAST - np.uint64(1)) >> np.uint64(30))
    lane = np.concatenate(moved)
    digits = np.concatenate(digits)[np.argsort(lane.astype(np.uint16), kind="stable")]
    while (carry := digits >> _DIGIT).any():  # never out of a lane's first digit
        digits = (digits & np.uint64(0xFFFFFFFF)) + np.append(carry[1:], np.uint64(0))
    body = np.bincount(lane, minlength=lanes).astype("<u2").tobytes() + digits.astype("<u4").tobytes()
    return _HEADER.pack(_MAGIC, len(ids), vocabulary, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one raises ``ValueError``."""
    magic, count, vocabulary, check = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != check:
        raise ValueError("damaged block of token ids")
    lanes = -(-count // STEPS)
    steps = -(-count // lanes)
    lengths = np.frombuffer(body, "<u2", lanes).astype(np.int64)
    digits = np.frombuffer(body, "<u4", offset=2 * lanes).astype(np.uint64)
    # Two zero digits follow each lane. The coder's window is 62 bits wide, so later reads straddle two digits.
    ends = np.cumsum(lengths)
    digits = np.insert(digits, np.repeat(ends, 2), np.uint64(0))
    at = ends - lengths + 2 * np.arange(lanes)
    straddling = (digits[:-1] << np.uint64(30) | digits[1:] >> np.uint64(2)) & np.uint64(0xFFFFFFFF)
    value = digits[at] << np.uint64(30) | digits[at + 1] >> np.uint64(2)
    at += 1
    width = np.full(lanes, 1 << 62, np.uint64)
    model, rows, learnt = IdPredictor(vocabulary, lanes), np.empty((steps, lanes), np.int32), 0
    model.index_places()
    for step in range(steps):
        if step and _counts_due(step):
            model.learn_counts(rows[learnt:step].ravel())
            model.index_places()
            learnt = step
        model.look_up()
        part = width >> _BITS
        row = rows[step] = model.find(_quotients(value, part).astype(np.int32))
        starts, sizes = model.intervals(row)
        value -= part * starts.astype(np.uint64)
        width = part * sizes.astype(np.uint64)
        narrow = np.flatnonzero(width < _LEAST)
        value[narrow] = value[narrow] << _DIGIT | straddling[at[narrow]]
        at[narrow] += 1
        width[narrow] <<= _DIGIT
        model.learn(row)
    return rows.T.ravel()[:count]

"""A range coder for token ids whose model mixes order-0, order-1 and order-2 predictions.

Ids are coded in blocks that know nothing of each other: each starts with the same model,
has its own checksum, and can be read alone. In a block, the two ids before and the one id
before each predict the id that followed them last time. How often such predictions were
right, by how sure they are, sets their shares of the range; the rest goes to an order-0
model. That one starts with how often each id comes in the whole call, and adapts to how
common the ids of the block are. All blocks of a call are coded side by side, one id of each
per step, so numpy does the work.

Layout (little-endian): ``TKRD``, then as unsigned 32-bit integers the number of ids, of
blocks and of words in the table of ids, for each block its number of words and the CRC-32
of them and its ids, then the compressed table of how often each id comes, and last the words of all
blocks.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import zstandard

MAGIC = b"TKRD"
BLOCK_IDS = 2048
#: Blocks coded side by side; bounds memory at about 100 MB.
SIDE_BY_SIDE = 4096
ID_BITS = 19
LARGEST_ID = (1 << ID_BITS) - 1

#: The range is dealt in 2**28 parts, of which the order-0 model gets 1 to 15 sixteenths.
TOTAL_BITS = 28
ORDER_0_BITS = 24
#: Parts of the order-0 model: 2**12 are dealt to classes of ids, 2**12 of each class to its ids.
CLASS_BITS = SHARE_BITS = 12
CLASS_IDS = 256
#: So many ids weigh as much in a block's classes as those of the whole call do.
PRIOR_IDS = 512
SLOT_BITS = 11
SLOT_MASK = (1 << SLOT_BITS) - 1
#: Steps after which the shares are drawn up anew.
REFRESH = frozenset({64, 128, 256, 512, 768, 1024, 1280, 1536, 1792})
WORD, TOTAL_SHIFT, SMALL = np.uint64(32), np.uint64(TOTAL_BITS), np.uint64(1 << 32)
#: The largest part of the range; only damaged data point beyond it.
MOST = np.uint64((1 << TOTAL_BITS) - 1)
#: The next run length after a right prediction, where a context keeps it.
LONGER_RUN = np.array([1, 2, 3, 3]) << ID_BITS


def _dealt(counts: np.ndarray, parts: int) -> np.ndarray:
    """``parts`` shared out in each row by its counts; what has a count gets at least one."""
    sizes = (counts > 0) + counts * (parts - (counts > 0).sum(axis=1, keepdims=True)) // counts.sum(axis=1, keepdims=True)
    sizes[np.arange(len(sizes)), counts.argmax(axis=1)] += parts - sizes.sum(axis=1)
    return sizes


class _Frequencies:
    """How often each id comes in a call. Ids are ranked by it; 256 neighbouring ranks are a class."""

    def __init__(self, counts: np.ndarray) -> None:
        self.ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self.ranks = np.zeros(len(counts), np.int64)
        self.ranks[self.ids] = np.arange(len(self.ids))
        ranked = np.zeros((-(-len(self.ids) // CLASS_IDS), CLASS_IDS), np.int64)
        ranked.ravel()[: len(self.ids)] = counts[self.ids]
        widths = _dealt(ranked, 1 << SHARE_BITS)
        self.widths, self.starts = widths.ravel(), (np.cumsum(widths, axis=1) - widths).ravel()
        #: The rank of every part of every class.
        self.table = np.repeat(np.arange(ranked.size, dtype=np.int32), self.widths)
        self.classes = 1 + PRIOR_IDS * ranked.sum(axis=1) // ranked.sum()


class _Model:
    """The adaptive model of blocks coded side by side."""

    def __init__(self, blocks: int, frequencies: _Frequencies) -> None:
        self.rows = np.arange(blocks)
        self.classes = np.tile(frequencies.classes, (blocks, 1))
        self.slots, self.states, self.kinds = self.rows << SLOT_BITS, self.rows << 4, self.rows * self.classes.shape[1]
        self.last = self.last_two = np.zeros(blocks, np.int64)
        #: For each context the id that followed it, and above it how often in a row (up to 3).
        self.after_one = np.zeros(blocks << SLOT_BITS, np.int64)
        self.after_two = np.zeros(blocks << SLOT_BITS, np.int64)
        #: For each pair of run lengths how often order 2, order 1 and order 0 were needed.
        self.needed = np.tile(np.array([1, 1, 4], np.int64), (blocks * 16, 1))
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.refresh()

    def refresh(self) -> None:
        """Take in what came since the last time, and deal the range anew."""
        if self.seen:
            needed, kinds = (np.concatenate(column) for column in zip(*self.seen))
            self.needed += np.bincount(needed, minlength=self.needed.size).reshape(self.needed.shape)
            self.classes += np.bincount(kinds, minlength=self.classes.size).reshape(self.classes.shape)
            self.seen = []
        sizes = _dealt(self.classes, 1 << CLASS_BITS)
        self.sizes, self.starts = sizes.ravel(), ((np.cumsum(sizes, axis=1) - sizes) << SHARE_BITS).ravel()
        two, one, neither = self.needed.T
        self.units = 1 + 14 * neither // (two + one + neither)
        self.shares = ((16 - self.units) << ORDER_0_BITS) * two // (two + one)

    def class_table(self) -> np.ndarray:
        """The class of every class part of every block."""
        return np.repeat(np.tile(np.arange(self.classes.shape[1], dtype=np.int16), len(self.rows)), self.sizes)

    def predict(self) -> None:
        """Find the predictions for the next ids and their shares of the range."""
        mixed = self.last * 40503
        self.at_one = (mixed >> 5 & SLOT_MASK) + self.slots
        self.at_two = (mixed + self.last_two * 30011 >> 5 & SLOT_MASK) + self.slots
        self.raw_one, self.raw_two = self.after_one.take(self.at_one), self.after_two.take(self.at_two)
        self.one, self.two = self.raw_one & LARGEST_ID, self.raw_two & LARGEST_ID
        self.state = (self.raw_two >> ID_BITS << 2) + (self.raw_one >> ID_BITS) + self.states
        self.unit, self.share_two = self.units.take(self.state), self.shares.take(self.state)
        self.predicted = (16 - self.unit) << ORDER_0_BITS

    def learn(self, ids: np.ndarray, order: np.ndarray, kind: np.ndarray) -> None:
        """Take in the ids that came, which column of ``needed`` coded each, and their classes."""
        self.seen.append((self.state * 3 + order, kind))
        self.after_one[self.at_one] = LONGER_RUN.take(self.raw_one >> ID_BITS) * (self.one == ids) + ids
        self.after_two[self.at_two] = LONGER_RUN.take(self.raw_two >> ID_BITS) * (self.two == ids) + ids
        self.last_two, self.last = self.last, ids


def _encode_blocks(ids: np.ndarray, frequencies: _Frequencies) -> list[bytes]:
    """Code the rows of ``ids``, ranks by frequency, one block each."""
    blocks, steps = ids.shape
    model = _Model(blocks, frequencies)
    words, used = np.zeros((blocks, steps + 4), np.uint32), np.zeros(blocks, np.int64)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    for step, now in enumerate(np.ascontiguousarray(ids.astype(np.int32).T)):
        if step in REFRESH:
            model.refresh()
        model.predict()
        now = now.astype(np.int64)
        kind = now // CLASS_IDS + model.kinds
        width = model.sizes.take(kind)
        start = model.predicted + model.unit * (model.starts.take(kind) + width * frequencies.starts.take(now))
        share = model.unit * width * frequencies.widths.take(now)
        order = np.full(blocks, 2)
        hit = (model.one == now).nonzero()[0]
        order[hit], start[hit], share[hit] = 1, model.share_two[hit], model.predicted[hit] - model.share_two[hit]
        hit = (model.two == now).nonzero()[0]
        order[hit], start[hit], share[hit] = 0, 0, model.share_two[hit]
        part = size >> TOTAL_SHIFT
        moved = low + part * start.view(np.uint64)
        carried = (moved < low).nonzero()[0]
        place = used[carried] - 1
        while len(carried):
            words[carried, place] += np.uint32(1)
            over = words[carried, place] == 0
            carried, place = carried[over], place[over] - 1
        low, size = moved, part * share.view(np.uint64)
        full = (size < SMALL).nonzero()[0]
        words[full, used[full]] = low[full] >> WORD
        used[full] += 1
        low[full] <<= WORD
        size[full] <<= WORD
        model.learn(now, order, kind)
    words[model.rows, used] = low >> WORD
    words[model.rows, used + 1] = low & np.uint64(0xFFFFFFFF)
    return [row[: n + 2].astype("<u4").tobytes() for row, n in zip(words, used)]


def _decode_blocks(words: np.ndarray, begin: np.ndarray, steps: int, frequencies: _Frequencies) -> np.ndarray:
    """Read blocks that begin at the given words back into rows of ranks."""
    blocks = len(begin)
    model = _Model(blocks, frequencies)
    table, parts = model.class_table(), model.rows << CLASS_BITS
    at = begin + 2
    code = words[begin].astype(np.uint64) << WORD | words[begin + 1].astype(np.uint64)
    size = np.full(blocks, 2**64 - 1, np.uint64)
    ids = np.zeros((steps, blocks), np.int32)
    for step in range(steps):
        if step in REFRESH:
            model.refresh()
            table = model.class_table()
        model.predict()
        part = size >> TOTAL_SHIFT
        value = np.minimum(code // part, MOST).view(np.int64)
        inside = np.maximum(value - model.predicted, 0) // model.unit
        kind = table.take((inside >> SHARE_BITS) + parts).astype(np.int64)
        own = kind + model.kinds
        first, width = model.starts.take(own), model.sizes.take(own)
        now = frequencies.table.take((inside - first) // width + (kind << SHARE_BITS)).astype(np.int64)
        start = model.predicted + model.unit * (first + width * frequencies.starts.take(now))
        share = model.unit * width * frequencies.widths.take(now)
        order = np.full(blocks, 2)
        hit = (value < model.predicted).nonzero()[0]
        order[hit], start[hit], share[hit] = 1, model.share_two[hit], model.predicted[hit] - model.share_two[hit]
        now[hit] = model.one[hit]
        hit = (value < model.share_two).nonzero()[0]
        order[hit], start[hit], share[hit], now[hit] = 0, 0, model.share_two[hit], model.two[hit]
        code -= part * start.view(np.uint64)
        size = part * share.view(np.uint64)
        empty = (size < SMALL).nonzero()[0]
        code[empty] = code[empty] << WORD | words.take(at[empty], mode="clip").astype(np.uint64)
        size[empty] <<= WORD
        at[empty] += 1
        ids[step] = now
        model.learn(now, order, now // CLASS_IDS + model.kinds)
    return np.ascontiguousarray(ids.T)


def encode(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to 524,287."""
    if len(ids) and int(ids.max()) > LARGEST_ID:
        raise ValueError(f"ids above {LARGEST_ID} are not supported")
    blocks = -(-len(ids) // BLOCK_IDS)
    counts = np.bincount(ids, minlength=1)
    padded = np.full(blocks * BLOCK_IDS, counts.argmax(), "<u4")
    padded[: len(ids)] = ids
    rows = padded.reshape(blocks, BLOCK_IDS)
    coded: list[bytes] = []
    if blocks:
        frequencies = _Frequencies(counts)
        for start in range(0, blocks, SIDE_BY_SIDE):
            coded += _encode_blocks(frequencies.ranks[rows[start : start + SIDE_BY_SIDE]], frequencies)
    table = zstandard.compress(counts.astype("<u4").tobytes())
    table += bytes(-len(table) % 4)
    index = [(len(block) // 4, crc32(row.tobytes(), crc32(block))) for block, row in zip(coded, rows)]
    head = np.array([len(ids), blocks, len(table) // 4, *np.array(index, np.int64).ravel()], "<u4")
    return b"".join([MAGIC, head.tobytes(), table, *coded])


def _read_frequencies(table: bytes) -> _Frequencies:
    try:
        counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(table, allow_extra_data=True), "<u4").astype(np.int64)
    except zstandard.ZstdError as error:
        raise ValueError("the table of ids is damaged") from error
    if not counts.any():
        raise ValueError("the table of ids is damaged")
    return _Frequencies(counts)


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (not included; by default all).

    Raises ValueError when the data are damaged.
    """
    if data[:4] != MAGIC:
        raise ValueError("not a token block file")
    words = np.frombuffer(data, "<u4", offset=4)
    count, blocks, table = (int(n) for n in words[:3])
    index = words[3 : 3 + 2 * blocks].reshape(blocks, 2).astype(np.int64)
    begin = 3 + 2 * blocks + table + np.cumsum(index[:, 0]) - index[:, 0]
    if len(words) != 3 + 2 * blocks + table + index[:, 0].sum():
        raise ValueError("the token block file is cut off")
    last = blocks if last is None else min(last, blocks)
    read = [np.zeros(0, np.uint32)]
    if first < last:
        frequencies = _read_frequencies(words[3 + 2 * blocks : 3 + 2 * blocks + table].tobytes())
        words = np.append(words, np.zeros(2, np.uint32))
    for start in range(first, last, SIDE_BY_SIDE):
        end = min(last, start + SIDE_BY_SIDE)
        ids = frequencies.ids.astype("<u4")[_decode_blocks(words, begin[start:end], BLOCK_IDS, frequencies)]
        for number, row in enumerate(ids, start):
            block = words[begin[number] : begin[number] + index[number, 0]].tobytes()
            if crc32(row.tobytes(), crc32(block)) != index[number, 1]:
                raise ValueError(f"block {number} is damaged")
        read.append(ids.ravel())
    return np.concatenate(read)[: max(0, count - first * BLOCK_IDS)]

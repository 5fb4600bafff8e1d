"""Packs documents into full training windows, next to documents on similar subjects.

The documents are first sorted by a weighted min-hash of their token ids, in which rare ids
weigh most, so that similar ones lie close together in the whole table. Every task then
indexes a run of its documents (a shard) by BM25 over token ids. A seed document opens a window; its best unused neighbours from the index follow until the window is full.
What is left of a cut document opens the next window. What remains at the end of a shard is
dealt into sequences whose lengths are powers of two, so no window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import slices
from clickstar.llm.tokens import default_tokenizer, word_tokenizer
from clickstar.sources.tables import read_table, written

WINDOW = 2048
END_ID = 1
#: Words of a seed that are looked up at a time, those that weigh most in it first.
QUERY_TERMS = 16
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Min-hashes a document is sorted by, and the power of an id's rarity that is its weight in them.
HASHES, RARITY_POWER = 4, 4
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class LexicalIndex:
    """BM25 over the documents of one shard; each term lists its documents and what it adds to their scores."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        sizes = np.array([len(ids) for ids in documents])
        owners = np.repeat(np.arange(len(documents)), sizes)
        pairs, counts = np.unique(np.concatenate(documents).astype(np.int64) * len(documents) + owners, return_counts=True)
        terms, self.documents = np.divmod(pairs, len(documents))
        known, first, df = np.unique(terms, return_index=True, return_counts=True)
        self.first, self.last = first, first + df
        rarity = np.log1p((len(documents) - df + 0.5) / (df + 0.5))
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * sizes / sizes.mean()
        self.weights = np.repeat(rarity, df) * counts * (SATURATION + 1) / (counts + SATURATION * length[self.documents])
        by_document = np.lexsort((-self.weights, self.documents))
        number = np.repeat(np.arange(len(known)), df)[by_document]
        begin = np.searchsorted(self.documents[by_document], np.arange(len(documents) + 1))
        self.queries = [number[a:b] for a, b in zip(begin, begin[1:])]

    def neighbours(self, seed: int, used: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with ``seed``, best first; ties in document order.

        Those that share one of its heaviest terms come first. The next terms are looked up
        when these documents run out; by then the caller has marked them in ``used``.
        """
        query = self.queries[seed]
        for head in range(0, len(query), QUERY_TERMS):
            places = np.concatenate([np.arange(self.first[t], self.last[t]) for t in query[head : head + QUERY_TERMS]])
            scores = np.bincount(self.documents[places], self.weights[places], len(used))
            scores[used] = 0
            found = np.flatnonzero(scores)
            yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def pack_shard(documents: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every id of the shard once."""
    index = LexicalIndex(documents)
    sizes = [len(ids) for ids in documents]
    used = np.zeros(len(documents), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    left, unused, sequence = sum(sizes), 0, 0
    seed, start = 0, 0
    used[0] = True
    while left:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        left -= room
        offset, nearby = 0, None
        while offset < room:
            if start == sizes[seed]:
                if nearby is None:
                    nearby = index.neighbours(first, used)
                seed, start = next(nearby, -1), 0
                while seed < 0:
                    seed, unused = (-1 if used[unused] else unused), unused + 1
                used[seed] = True
            if not offset:
                first = seed
            length = min(sizes[seed] - start, room - offset)
            pieces.append((seed, start, length, sequence, offset))
            offset, start = offset + length, start + length
        sequence += 1
    return pieces


def id_ranks(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """For each min-hash, every id's rank in a random order that favours ids rare in the whole table."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            own = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        known = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total[known])], ["id", "n"])

    # Few tasks, as each returns up to a whole vocabulary.
    tasks = encoded.select("ids").coalesce(encoded.sparkSession.sparkContext.defaultParallelism)
    counts = tasks.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    known, n = (counts.column(name).to_numpy() for name in ("id", "n"))
    total = np.ones(int(known.max(initial=0)) + 1)
    total[known] = n
    weights = np.log((total.sum() + 1) / total) ** RARITY_POWER
    return np.argsort(np.argsort(np.random.default_rng(0).exponential(size=(HASHES, len(total))) / weights)).astype(">u4")


def side_by_side(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    """``encoded`` sorted so that documents with the same rare ids follow each other.

    Documents with equal min-hashes are split by their row number, so many copies of one
    text do not meet in one task.
    """
    ranks = id_ranks(encoded, kind)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            own = batch.column("ids").to_pylist()
            ids = np.frombuffer(b"".join(own), kind)
            begin = np.cumsum([0, *map(len, own[:-1])]) // kind.itemsize
            first = np.stack([np.minimum.reduceat(rank[ids], begin) for rank in ranks], axis=1).astype(">u4")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes() for row in first], pa.binary())], [*batch.schema.names, "place"]
            )

    numbered = encoded.withColumn("row", F.monotonically_increasing_id())
    placed = numbered.mapInArrow(place, "doc_id bigint, ids binary, row bigint, place binary")
    return placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row").select("doc_id", "ids")


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every token of every whole text, with ``end_id`` after each, dealt into sequences.

    One row per piece: its document, the document's ids before it, its length, the
    document's ids in all, its sequence and place there, and its ids as little-endian
    unsigned 32-bit integers. A sequence holds ``window`` ids or a smaller power of two. A
    null or empty text has only the end id. Repeated documents are packed one by one; other
    columns are ignored. ``window`` must be a power of two.
    """
    kind = np.min_scalar_type(max(len(word_tokenizer(tokenizer).ends_word) - 1, end_id))
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in slices(batches):
            ids = [np.frombuffer(own, "<u4").astype(kind).tobytes() + end for own in encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "ids"):
            ids = [np.frombuffer(own, kind).astype("<u4") for own in batch.column("ids").to_pylist()]
            numbers, starts, lengths, sequence, offsets = np.array(pack_shard(ids, window), np.int64).T
            columns = [
                batch.column("doc_id").take(pa.array(numbers)),
                *(pa.array(c) for c in (starts, lengths, np.array([len(own) for own in ids])[numbers], sequence + sequences, offsets)),
                pa.array([ids[n][s : s + size].tobytes() for n, s, size in zip(numbers, starts, lengths)], pa.binary()),
            ]
            sequences += int(sequence[-1]) + 1
            yield pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in PIECES.split(", ")])

    encoded = written(documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary"), "packing-ids")
    return side_by_side(encoded, kind).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, with a checksum for each piece."""
    packed = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Ranked lexical search over K2-treaps: quadtrees of the term-document grid that store impact maxima.

The documents are indexed in shards. A shard's grid has a row for each term and a column for
each document; a point is a term that occurs in a document. The grid is halved both ways again
and again; every cell that holds points keeps which of its quarters do and the largest impact
in it. A query follows the rows of all its terms down these cells at once, over ever smaller
ranges of documents, and takes the ranges with the highest possible score first. Ranges that
can't reach the best documents found so far are never opened, so the result is exact.

Scores are BM25 in whole numbers, with statistics of all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import SLICE_BYTES, slices, top_rows
from clickstar.session import new_work_folder
from clickstar.sources.tables import read_table, written

#: Upper-case letters become lower-case; what separates terms becomes a space.
TO_TERMS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
#: Text of the queries that are searched at a time, and ranges of documents that are opened at a time.
QUERY_BLOCK_BYTES, OPENED_AT_ONCE = 1 << 20, 128
#: Impacts stay below a million, so their maxima fit in a byte, rounded up.
MAXIMUM_STEP = 4096
CHILDREN = np.array([bin(mask).count("1") for mask in range(16)], np.uint8)
SHARD = (
    "height int, count_type string, terms binary, doc_ids binary, lengths binary, frequencies binary, quarters binary, maxima binary, counts binary"
)
SHARD_COLUMNS = [column.split()[0] for column in SHARD.split(", ")]
#: Stands for a missing doc_id.
NO_ID = -(2**63)


def terms_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the text that each is from. A null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    limits = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
    _, offsets, data = texts.buffers()
    first = int(np.frombuffer(offsets, np.int64)[texts.offset])
    data = np.frombuffer((data or pa.py_buffer(b"")).to_pybytes()[first : first + int(limits[-1])].translate(TO_TERMS), np.uint8)
    inside = data != 32
    begins = inside.copy()
    # A text's first letter begins a term, whatever the text before it ends with.
    begins[1:] &= ~inside[:-1]
    fresh = limits[:-1][np.diff(limits) > 0]
    begins[fresh] = inside[fresh]
    places = np.flatnonzero(begins)
    letters = np.concatenate([[0], np.cumsum(inside)])
    buffers = [None, pa.py_buffer(letters[np.append(places, len(data))]), pa.py_buffer(data[inside])]
    terms = pa.Array.from_buffers(pa.large_binary(), len(places), buffers)
    return terms.dictionary_encode(), np.searchsorted(limits, places, "right") - 1


def _interleaved(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Places of points along the curve that visits a grid quarter by quarter."""
    places = rows >> height << 2 * height
    for bit in range(height):
        places |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
    return places


@dataclass
class Treap:
    """The cells of one shard, level by level from the largest: square bands of rows, down to single points.

    ``quarters`` has the occupied quarters of each cell as bits, ``maxima`` the largest impact
    in each cell, in steps rounded up, and ``counts`` how often each point's term occurs.
    Points are numbered after the cells.
    """

    height: int
    quarters: np.ndarray
    maxima: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, impacts: np.ndarray, documents: int) -> Treap:
        """The cells over points at (row, column)."""
        height = max(1, int(documents - 1).bit_length())
        places = _interleaved(rows, columns, height)
        order = np.argsort(places)
        places, largest = places[order], -(-impacts[order] // MAXIMUM_STEP)
        quarters, maxima = [], []
        for _ in range(height):
            starts = np.flatnonzero(np.diff(places >> 2, prepend=-1))
            quarters.append(np.bitwise_or.reduceat(1 << (places & 3), starts))
            largest = np.maximum.reduceat(largest, starts)
            maxima.append(largest)
            places = places[starts] >> 2
        levels = [np.concatenate(parts[::-1]).astype(np.uint8) for parts in (quarters, maxima)]
        return cls(height, *levels, counts[order].astype(np.min_scalar_type(int(counts.max()))))

    def __post_init__(self) -> None:
        below = CHILDREN[self.quarters]
        bands = len(self.quarters) + len(self.counts) - int(below.sum(dtype=np.int64))
        self.first_child = bands + np.cumsum(below, dtype=np.int64) - below

    def child(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell; -1 if it is empty or the cell is -1."""
        mask = self.quarters[cells]
        inner = self.first_child[cells] + CHILDREN[mask & ((1 << quarter) - 1)]
        return np.where((cells >= 0) & (mask >> quarter & 1 > 0), inner, -1)

    def highest(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score possible in each range of documents, given its cell for each term."""
        return np.where(cells >= 0, self.maxima[cells], 0).astype(np.int64) @ weights * MAXIMUM_STEP

    def scores(self, points: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of single documents, given their point for each term."""
        counts = np.where(points >= 0, self.counts[np.maximum(points - len(self.quarters), 0)], 0).astype(np.int64)
        return impact(counts, lengths[:, None]) @ weights


def impact(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight; below a million."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * lengths)


def best_documents(
    treap: Treap, rows: np.ndarray, weights: np.ndarray, lengths: np.ndarray, k: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """The shard's best ``k`` documents and those that tie with the last, if they score at least ``least``; and their scores.

    ``rows`` are the query's terms in this shard, ``weights`` their weights.
    """
    cells = (rows >> treap.height)[None]
    # The open ranges of documents: level, number within the level, highest possible score, cell for each term.
    ranges = [np.zeros(1, np.int64), np.zeros(1, np.int64), treap.highest(cells, weights), cells]
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(ranges[0]):
        order = np.argsort(-ranges[2])
        level, number, _, cells = (np.repeat(column[order[:OPENED_AT_ONCE]], 2, axis=0) for column in ranges)
        half = np.arange(len(level)) & 1
        row_bit = rows[None] >> (treap.height - 1 - level)[:, None] & 1
        cells = treap.child(cells, 2 * row_bit + half[:, None])
        level, number, occupied = level + 1, 2 * number + half, (cells >= 0).any(axis=1)
        single, wide = occupied & (level == treap.height), occupied & (level < treap.height)
        if single.any():
            found = np.concatenate([found, number[single]])
            scores = np.concatenate([scores, treap.scores(cells[single], lengths[number[single]], weights)])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            found, scores = found[scores >= least], scores[scores >= least]
        opened = [level[wide], number[wide], treap.highest(cells[wide], weights), cells[wide]]
        ranges = [np.concatenate([old[order[OPENED_AT_ONCE:]], new]) for old, new in zip(ranges, opened)]
        ranges = [column[ranges[2] >= least] for column in ranges]
    return found, scores


def build_index(documents: DataFrame, shard_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """Index every term of every whole text: one row per shard, and the number of documents with terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners = terms_of(batch.column("text"))[1]
            yield pa.RecordBatch.from_pydict({"documents": [len(np.unique(owners))], "terms": [len(owners)]})

    sums = documents.select("text").mapInArrow(count, "documents bigint, terms bigint").agg(F.sum("documents"), F.sum("terms"))
    total, all_terms = (int(n or 0) for n in sums.first())

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=shard_bytes):
            terms, owners = terms_of(batch.column("text"))
            if not len(terms):
                continue
            lengths = 100 - 50 + 50 * np.bincount(owners, minlength=batch.num_rows) * total // all_terms
            pairs, counts = np.unique(terms.indices.to_numpy().astype(np.int64) * batch.num_rows + owners, return_counts=True)
            rows, columns = np.divmod(pairs, batch.num_rows)
            frequencies = np.bincount(rows)
            # Frequent terms come first, so that rows with similar impacts share cells.
            order = np.argsort(-frequencies, kind="stable")
            place = np.argsort(order)
            treap = Treap.build(place[rows], columns, counts, impact(counts, lengths[columns]), batch.num_rows)
            words = b" ".join(terms.dictionary.take(pa.array(order)).to_pylist())
            ids = pc.fill_null(batch.column("doc_id").cast(pa.int64()), NO_ID).to_numpy()
            arrays = (ids, lengths, frequencies[order], treap.quarters, treap.maxima, treap.counts)
            columns = [pa.array([treap.height], pa.int32()), pa.array([treap.counts.dtype.str])]
            columns += [pa.array([value], pa.binary()) for value in (words, *(array.tobytes() for array in arrays))]
            yield pa.RecordBatch.from_arrays(columns, SHARD_COLUMNS)

    return written(documents.select("doc_id", "text").mapInArrow(index, SHARD), "search-index"), total


def query_blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Item ids with their texts, in blocks of bounded size; texts with the same id are one query."""
    block: list[tuple[object, str]] = []
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    for item_id, text in texts.toLocalIterator():
        block.append((item_id, text))
        if sum(len(text) for _, text in block) > QUERY_BLOCK_BYTES:
            yield block
            block = []
    if block:
        yield block


def _ranked(index: DataFrame, total: int, texts: list[str], k: int) -> DataFrame:
    """The best ``k`` documents for each text: item (its number), rank, doc_id and score."""
    terms, owners = terms_of(pa.array(texts, pa.string()))
    wanted = terms.dictionary
    pairs = np.unique(owners * len(wanted) + terms.indices.to_numpy().astype(np.int64))
    queries = np.split(pairs % max(1, len(wanted)), np.searchsorted(pairs, np.arange(1, len(texts)) * len(wanted)))

    def places(words: pa.Scalar) -> np.ndarray:
        """The row of each wanted term in a shard; -1 if it doesn't occur."""
        known = pa.array(words.as_py().split(b" "), pa.large_binary())
        return pc.fill_null(pc.index_in(wanted, known), -1).to_numpy()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for words, frequencies in zip(batch.column("terms"), batch.column("frequencies")):
                rows = places(words)
                sums += np.where(rows >= 0, np.frombuffer(frequencies.as_py(), np.int64)[rows], 0)
        known = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"term": known, "documents": sums[known]})

    counted = index.select("terms", "frequencies").mapInArrow(count, "term bigint, documents bigint")
    counted = counted.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    weights = np.zeros(len(wanted), np.int64)
    for term, df in zip(*(counted.column(name).to_pylist() for name in ("term", "documents"))):
        weights[term] = floor(1000 * log((2 * total + 2) / (2 * df + 1)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What one shard found raises the score that the next ones have to reach.
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for shard in zip(*(batch.column(name) for name in SHARD_COLUMNS)):
                height, count_type, words, *data = shard
                ids, lengths, _, quarters, maxima, counts = (np.frombuffer(v.as_py(), np.uint8) for v in data)
                ids, lengths, rows = ids.view(np.int64), lengths.view(np.int64), places(words)
                treap = Treap(height.as_py(), quarters, maxima, counts.view(count_type.as_py()))
                for number, query in enumerate(queries):
                    used = query[(rows[query] >= 0) & (weights[query] > 0)]
                    if not len(used):
                        continue
                    old_ids, old_scores = best[number]
                    least = int(old_scores[k - 1]) if len(old_scores) == k else 1
                    found, scores = best_documents(treap, rows[used], weights[used], lengths, k, least)
                    found, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
                    order = np.lexsort((found, -scores))[:k]
                    best[number] = found[order], scores[order]
        items = np.repeat(np.arange(len(best), dtype=np.int32), [len(found) for found, _ in best])
        found, scores = (np.concatenate([column, *columns]) for column, columns in zip(2 * [np.zeros(0, np.int64)], zip(*best)))
        yield pa.RecordBatch.from_pydict({"item": items, "doc_id": found, "score": scores})

    return top_rows(index.mapInArrow(search, "item int, doc_id bigint, score bigint"), ["item"], [F.desc("score"), F.asc("doc_id")], k)


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50, shard_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each item (item_id, text) best: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are
    lower-cased. Equal scores are ranked by doc_id, and documents without a term of the item
    are left out. Null and empty texts have no terms. Rows with the same item_id are one item,
    those without one too. Repeated documents are ranked one by one; a null doc_id counts as
    the smallest. Other columns are ignored.

    The index is written once, in shards of about ``shard_bytes`` of text, and searched by blocks of items.
    """
    spark = documents.sparkSession
    index, total = build_index(documents, shard_bytes)
    folder = new_work_folder(spark, "search")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none")
    parts = [f"{folder}/none"]
    for block in query_blocks(items.select("item_id", "text")):
        names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], f"item int, {schema.split(',')[0]}")
        ranked = _ranked(index, total, [text for _, text in block], k).join(F.broadcast(names), "item")
        doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
        parts.append(f"{folder}/block={len(parts)}")
        ranked.select("item_id", "rank", doc_id, "score").write.parquet(parts[-1])
    return spark.read.schema(schema).parquet(*parts)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Mines hard negatives by exact integer inner products, computed in a residue number system.

Vectors become whole numbers. Their products are taken modulo several small primes, each as
a float32 matrix product that is exact because the remainders are small, and the Chinese
remainder theorem puts the signed scores together again. All rows meet the anchors in blocks
of bounded size; tasks return only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import top_rows
from clickstar.session import new_work_folder
from clickstar.sources.tables import read_table

SCALE = 256
#: Anchors sent to every task at a time, and scores held at a time.
ANCHOR_BLOCK, SCORES_AT_ONCE = 8192, 1 << 21
#: Primes below 512, largest first. Remainders lie within 254 of zero, so 256 products add up exactly in float32.
PRIMES = [p for p in range(511, 2, -2) if all(p % d for d in range(3, 23, 2))]
EXACT_PRODUCTS = 256
LEAST = np.iinfo(np.int64).min
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def primes_for(largest: float) -> list[int]:
    """So many primes that every score from -largest to largest has remainders of its own."""
    product, count = 1, 0
    while product <= 2 * largest:
        product, count = product * PRIMES[count], count + 1
    if product >= 2**62:
        raise ValueError("the vectors are too long for 64-bit scores")
    return PRIMES[:count]


def remainders(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo ``prime``, as the float32 values nearest to zero."""
    return (np.remainder(vectors + prime // 2, prime) - prime // 2).astype(np.float32)


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` and ``right``, given as remainders for each prime."""
    scores = np.zeros((len(left[0]), len(right[0])), np.int64)
    product = 1
    for a, b, prime in zip(left, right, primes):
        partial = np.zeros(scores.shape, np.int64)
        for start in range(0, a.shape[1], EXACT_PRODUCTS):
            partial += (a[:, start : start + EXACT_PRODUCTS] @ b[:, start : start + EXACT_PRODUCTS].T).astype(np.int64)
        scores += product * ((partial - scores) * pow(product, -1, prime) % prime)
        product *= prime
    return np.where(scores > product // 2, scores - product, scores)


class BestRows:
    """The best ``k`` rows of each anchor so far: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, k: int) -> None:
        self.k = k
        self.least = np.full(anchors, LEAST)
        self.anchor, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in a block of scores (anchors by rows); only ``allowed`` ones count."""
        allowed = allowed & (scores >= self.least[:, None])
        if scores.shape[1] > self.k and np.count_nonzero(allowed) > 4 * self.k * len(scores):
            kth = np.partition(np.where(allowed, scores, LEAST), -self.k, axis=1)[:, -self.k]
            allowed &= scores >= kth[:, None]
        anchor, row = np.nonzero(allowed)
        anchor, score, row = (
            np.concatenate(pair)
            for pair in ((self.anchor, anchor), (self.score, scores[anchor, row]), (self.row, ids[row]))
        )
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        last = rank == self.k - 1
        self.least[anchor[last]] = score[last]
        self.anchor, self.score, self.row = (values[rank < self.k] for values in (anchor, score, row))

    def batch(self, **more: np.ndarray) -> pa.RecordBatch:
        """The rows found, with further columns."""
        columns = {"anchor": self.anchor.astype(np.int32), "score": self.score, "row": self.row, **more}
        return pa.RecordBatch.from_pydict(columns)


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers: components times SCALE, rounded down; missing ones are zero."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(rows * SCALE)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Rows of another label that score almost as high as an anchor's best rows of its own label.

    Both tables have vec_id, label and embedding. An anchor's positives are its first
    ``positives`` rows of the same label and another vec_id. For each of them the first
    ``negatives`` rows of another label follow whose score is between the two percentages
    ``share`` of the positive's. Higher scores come first, ties by smaller vec_id.

    Rows take no part if vec_id, label or the vector is null, or if a component is null or
    not finite. Shorter vectors count as padded with zeros. Repeated rows are rows of their
    own. Other columns are ignored. Scores beyond 64 bits stop the job with an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding"]
    rows, anchors = (table.where(complete).select(*columns) for table in (vectors, anchors))
    length = F.aggregate("embedding", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.abs(x.cast("double")) * SCALE + 1, F.lit(2)))
    sizes = [table.select(F.max(length), F.max(F.size("embedding")), F.count(F.lit(1))).first() for table in (rows, anchors)]
    width = max(1, *(size[1] or 0 for size in sizes))
    # No score exceeds the product of the two longest vectors' lengths.
    primes = primes_for(((sizes[0][0] or 0.0) * (sizes[1][0] or 0.0)) ** 0.5)
    folder, blocks = new_work_folder(vectors.sparkSession, "hard-negatives"), ceil(sizes[1][2] / ANCHOR_BLOCK) or 1
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        _negatives_of(rows, own.toArrow(), primes, width, positives, negatives, share).write.parquet(f"{folder}/block={block}")
    return vectors.sparkSession.read.schema(RESULT).parquet(*(f"{folder}/block={block}" for block in range(blocks)))


def _negatives_of(
    rows: DataFrame, anchors: pa.Table, primes: list[int], width: int, positives: int, negatives: int, share: tuple[int, int]
) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark = rows.sparkSession
    anchor_ids, anchor_labels = (anchors.column(name).to_numpy()[:, None] for name in ("vec_id", "label"))
    whole_anchors = _whole_numbers(anchors.column("embedding").combine_chunks(), width)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, labels and scores (anchors by rows) of a few rows at a time."""
        left = [remainders(whole_anchors, prime) for prime in primes]
        step = max(16, SCORES_AT_ONCE // max(1, len(whole_anchors)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                whole = _whole_numbers(part.column("embedding"), width)
                scores = exact_scores(left, [remainders(whole, prime) for prime in primes], primes)
                yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), scores

    def same_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(whole_anchors), positives)
        for ids, labels, scores in scored(batches):
            best.add(scores, (labels == anchor_labels) & (ids != anchor_ids), ids)
        yield best.batch()

    order = [F.desc("score"), F.asc("row")]
    found = top_rows(rows.mapInArrow(same_label, "anchor int, score bigint, row bigint"), ["anchor"], order, positives).toArrow()
    anchor, place, score, row = (found.column(name).to_numpy() for name in ("anchor", "rank", "score", "row"))
    # For each positive of each anchor, the scores between which its negatives lie; none where it is missing.
    low, high = np.ones((positives, len(whole_anchors)), np.int64), np.zeros((positives, len(whole_anchors)), np.int64)
    low[place - 1, anchor], high[place - 1, anchor] = -(-share[0] * score // 100), share[1] * score // 100

    def other_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestRows(len(whole_anchors), negatives) for _ in range(positives)]
        for ids, labels, scores in scored(batches):
            for own, least, most in zip(best, low, high):
                own.add(scores, (labels != anchor_labels) & (scores >= least[:, None]) & (scores <= most[:, None]), ids)
        for number, own in enumerate(best, 1):
            yield own.batch(place=np.full(len(own.row), number, np.int32))

    chosen = rows.mapInArrow(other_label, "anchor int, score bigint, row bigint, place int")
    pairs = pa.table([anchor, place, anchor_ids[anchor, 0], row, score], ["anchor", "place", "anchor_id", "positive_id", "positive_score"])
    return (
        top_rows(chosen, ["anchor", "place"], order, negatives)
        .withColumnsRenamed({"row": "negative_id", "score": "negative_score"})
        .join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "place"])
        .select(*(column.split()[0] for column in RESULT.split(", ")))
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after every seventh one has moved to the next of ten labels."""
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))

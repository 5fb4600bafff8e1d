"""Removes passages that occurred earlier in the corpus, word for word.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash of the
short word sequences in it, so consecutive windows mostly share one. Such a run (a super-
k-mer) travels as one packed string to the bucket of its minimiser, where all equal windows
meet; sorting them tells which came first. Only the places of repeated windows return to
their documents.

Copies are merged before they travel: within a slice of documents only the first of equal
runs is sent, the others are known to be repeats. A word sequence that is the minimiser of
very many runs is avoided as one; windows that hold nothing else travel alone, each to the
bucket of its own hash. So no bucket has to hold a frequent phrase with all that surrounds it.
The packed strings that a slice sends to one bucket are compressed together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import slices, utf8, whole_groups
from clickstar.sources.tables import read_table

WINDOW = 20
SEED_WORDS = 4
#: Runs of one minimiser that a bucket may get before the minimiser is avoided.
CROWDED = 20_000
#: The most frequent minimisers that are avoided; each takes four bytes in every task.
MOST_CROWDED = 1_000_000
AVOIDED = np.uint32(1 << 31)
#: A task counts its buckets one after another, so that it holds a fraction of its rows at a time.
BUCKETS_PER_PARTITION = 8
SLICE_BYTES = 4 << 20
FACTOR = np.uint64(0x2545F4914F6CDD1D)


def _rolled(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values, by doubling."""
    hashes, width, total, covered = values.astype(np.uint64), 1, None, 0
    rest = length
    while rest:
        if rest & 1:
            if total is None:
                total = hashes
            else:
                total = total[: len(hashes) - covered] * FACTOR ** np.uint64(width) + hashes[covered:][: len(total)]
            covered += width
        rest >>= 1
        if rest:
            hashes = hashes[:-width] * FACTOR ** np.uint64(width) + hashes[width:]
            width *= 2
    total = total ^ (total >> np.uint64(32))
    return total * np.uint64(0x9E3779B97F4A7C15)


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every ``length`` consecutive values."""
    width = 1
    while 2 * width <= length:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (length - width)], values[length - width :])


class _Runs:
    """The super-k-mers of a slice of documents, in the order of the documents given."""

    def __init__(self, texts: list[bytes], crowded: np.ndarray, window: int) -> None:
        split = [text.split() for text in texts]
        self.words = list(chain.from_iterable(split))
        sizes = np.array([len(words) for words in split], np.int64)
        self.begin = np.cumsum(sizes) - sizes
        count = len(self.words) - window + 1
        self.first = self.last = self.key = np.zeros(0, np.int64)
        if count < 1:
            return
        codes = np.fromiter(map(crc32, self.words), np.uint32, len(self.words))
        seeds = (_rolled(codes, min(SEED_WORDS, window)) >> np.uint64(33)).astype(np.uint32)
        if len(crowded):
            seeds |= np.where(np.isin(seeds, crowded), AVOIDED, np.uint32(0))
        key = _smallest(seeds, window - min(SEED_WORDS, window) + 1)
        alone = key >= AVOIDED
        if alone.any():
            key = np.where(alone, (_rolled(codes, window) >> np.uint64(33)).astype(np.uint32) | AVOIDED, key)
        owner = np.repeat(np.arange(len(texts)), sizes)
        inside = owner[:count] == owner[window - 1 :]
        new = np.append(True, (key[1:] != key[:-1]) | (owner[1:count] != owner[: count - 1]) | alone[1:])
        self.first = np.flatnonzero(new & inside)
        ends = np.append(np.flatnonzero(new)[1:], count)[np.cumsum(new)[self.first] - 1]
        # A run that begins inside a document may end in windows that reach into the next one.
        self.last = np.minimum(ends, (self.begin + sizes - window + 1)[owner[self.first]])
        self.document = owner[self.first]
        self.key = key[self.first].astype(np.int64)


def _crowded_minimisers(documents: DataFrame, window: int) -> np.ndarray:
    """Minimisers that more than ``CROWDED`` different runs share, over the whole corpus."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint32)
        for batch in slices(batches, limit=SLICE_BYTES):
            runs = _Runs(utf8(batch), nothing, window)
            if not len(runs.first):
                continue
            # Copies of a run, which do not travel, have the same words before the window ends.
            codes = np.fromiter(map(crc32, runs.words), np.uint32, len(runs.words))
            ends = _rolled(codes, window)
            content = ends[runs.first] * FACTOR + ends[runs.last - 1]
            _, different = np.unique(content, return_index=True)
            keys, counts = np.unique(runs.key[different], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int32()), "n": pa.array(counts, pa.int64())})

    counted = documents.select("text").mapInArrow(count, "key int, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    crowded = counted.where(F.col("n") > CROWDED).orderBy(F.desc("n"), "key").limit(MOST_CROWDED).select("key")
    return np.sort(np.array([row.key for row in crowded.collect()], np.uint32))


def _pack_runs(ids: np.ndarray, first: np.ndarray, packed: list[bytes]) -> bytes:
    """Runs of words and where each begins, compressed together."""
    head = np.array([len(ids)], "<i8").tobytes()
    return zstandard.compress(b"".join([head, ids.astype("<i8").tobytes(), first.astype("<i8").tobytes(), b"\n".join(packed)]))


def _unpack_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    data = zstandard.decompress(data)
    count = int(np.frombuffer(data, "<i8", 1)[0])
    ids, first = np.frombuffer(data, "<i8", 2 * count, 8).reshape(2, count)
    return ids, first, data[8 + 16 * count :].split(b"\n")


def _repeats_among(runs: list[bytes], window: int) -> np.ndarray:
    """Rows of (doc_id, first, end) for the windows that occur earlier among the runs of one bucket."""
    ids, first, packed = zip(*map(_unpack_runs, runs))
    ids, first, packed = np.concatenate(ids), np.concatenate(first), list(chain.from_iterable(packed))
    order = np.lexsort((first, ids))
    ids, first = ids[order], first[order]
    split = [packed[i].split(b" ") for i in order.tolist()]
    words = list(chain.from_iterable(split))
    sizes = np.array([len(own) for own in split], np.int64)
    owner = np.repeat(np.arange(len(split)), sizes)
    hashes = _rolled(np.fromiter(map(crc32, words), np.uint32, len(words)), window)
    at = np.flatnonzero(owner[: len(hashes)] == owner[window - 1 :])
    # Equal windows have equal hashes; only windows whose hash comes twice are compared as text.
    _, number, counts = np.unique(hashes[at], return_inverse=True, return_counts=True)
    at = at[counts[number] > 1]
    texts = [b" ".join(words[i : i + window]) for i in at.tolist()]
    if not texts:
        return np.zeros((0, 3), np.int64)
    order = sorted(range(len(texts)), key=texts.__getitem__)
    begins = np.array([True, *(texts[a] != texts[b] for a, b in zip(order, order[1:]))])
    at = at[order]
    shift = first - np.cumsum(sizes) + sizes
    document, place = ids[owner[at]], at + shift[owner[at]]
    earliest = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    # Rows that repeat a document have its windows at the same places, and keep them like it.
    repeated = np.sort(at[(document != document[earliest]) | (place != place[earliest])])
    if not len(repeated):
        return np.zeros((0, 3), np.int64)
    rows = owner[repeated]
    return _joined(ids[rows], repeated + shift[rows], repeated + shift[rows] + 1)


def _joined(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of (doc_id, first, end), where one that begins at the end of the one before joins it."""
    begins = np.append(True, (ids[1:] != ids[:-1]) | (first[1:] != end[:-1]))
    last = np.append(np.flatnonzero(begins)[1:], len(ids)) - 1
    return np.stack([ids[begins], first[begins], end[last]], axis=1)


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, first, end: runs of windows, by their first words, that also start earlier in the corpus."""
    crowded = _crowded_minimisers(documents, window)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = parts * BUCKETS_PER_PARTITION

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            runs = _Runs(utf8(batch), crowded, window)
            if not len(runs.first):
                continue
            spans = zip(runs.first.tolist(), (runs.last + window - 1).tolist())
            packed = [b" ".join(runs.words[a:b]) for a, b in spans]
            sent: dict[bytes, int] = {}
            first_of = np.fromiter(map(sent.setdefault, packed, range(len(packed))), np.int64, len(packed))
            copy = first_of != np.arange(len(packed))
            ids = batch.column("doc_id").to_numpy()[runs.document]
            start = runs.first - runs.begin[runs.document]
            end = runs.last - runs.begin[runs.document]
            bucket = runs.key % buckets
            # A repeated row holds the same words at the same place; it repeats nothing earlier.
            later = copy & ((ids != ids[first_of]) | (start != start[first_of]))
            order = np.flatnonzero(~copy)[np.argsort(bucket[~copy], kind="stable")]
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            groups = [order[a:b] for a, b in zip(edges, edges[1:])]
            sent_to = [int(bucket[group[0]]) for group in groups]
            blobs = [_pack_runs(ids[group], start[group], [packed[i] for i in group.tolist()]) for group in groups]
            known = [None] * len(groups)
            if later.any():
                # Known repeats only pass through, by way of any bucket.
                sent_to.append(int(ids[0]) % buckets)
                blobs.append(None)
                known.append(_joined(ids[later], start[later], end[later]).astype("<i8").tobytes())
            columns = [pa.array(sent_to, pa.int32()), pa.array(blobs, pa.binary()), pa.array(known, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "runs", "known"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            runs: dict[int, list[bytes]] = {}
            found = []
            for bucket, blob, known in zip(*(table[c].to_pylist() for c in ("bucket", "runs", "known"))):
                if blob is None:
                    found.append(np.frombuffer(known, "<i8").reshape(-1, 3))
                else:
                    runs.setdefault(bucket, []).append(blob)
            for own in runs.values():
                found.append(_repeats_among(own, window))
            ids, first, end = np.concatenate(found).T
            columns = [pa.array(ids), pa.array(first, pa.int32()), pa.array(end, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "end"])

    packed = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        pack, "bucket int, runs binary, known binary"
    )
    placed = packed.repartitionById(parts, (F.col("bucket") % parts).cast("int")).sortWithinPartitions("bucket")
    return placed.mapInArrow(count, "doc_id bigint, first int, end int")


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with all their columns, and what is left of each text.

    Adds n_words, n_removed and kept_text: the words outside all repeated windows, joined by
    one space. A word is what lies between ASCII white space. A text of fewer than
    ``window`` words keeps them all; a null or empty one has none. Of documents with equal
    texts the one with the smallest doc_id keeps its words. Rows that repeat a document, with
    its doc_id and text, keep the same words as it; a doc_id must not stand for different
    texts. Rows without a doc_id keep all their words. Columns that already have one of the
    three names are replaced.
    """
    # Longer than any column's name, so it can't clash with one.
    repeats = f"{max(documents.columns, key=len)}_repeats"
    spans = repeated_windows(documents, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias(repeats))
    spans = spans.withColumnRenamed("doc_id", f"{repeats}_of")
    added = {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("").cast("string")}

    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            squeezed = [None if text is None else zstandard.compress(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(squeezed, pa.binary()))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            texts = [None if text is None else zstandard.decompress(text) for text in batch.column("text").to_pylist()]
            totals, removed, kept = [], [], []
            for text, spans in zip(texts, batch.column(repeats).to_pylist()):
                words = (text or b"").split()
                totals.append(len(words))
                end, left = 0, []
                for first, last in sorted((span["first"], span["end"] + window - 1) for span in spans or ()):
                    left += words[end:first] if first > end else []
                    end = max(end, last)
                left += words[end:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            columns = {name: batch.column(name) for name in batch.schema.names if name != repeats}
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            columns |= {"n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            columns["kept_text"] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    # Texts travel compressed to where their repeats are.
    small = documents.mapInArrow(squeeze, documents.withColumn("text", F.col("text").cast("binary")).schema)
    joined = small.join(spans, F.col("doc_id") == F.col(f"{repeats}_of"), "left").drop(f"{repeats}_of")
    return joined.mapInArrow(cut, documents.withColumns(added).schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, with a digest of what is kept."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

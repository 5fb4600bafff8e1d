"""Benchmark decontamination: finds benchmark passages in training documents by suffix arrays.

Every task builds a suffix array over the words of a run of documents (a shard) and
binary-searches each benchmark suffix in it. A document is never split between shards, so
no row is shuffled. A large benchmark is searched in blocks of items; what they hit in a
document is joined before it is judged. Words are runs of ASCII letters, digits and non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import slices, utf8
from clickstar.sources.tables import read_table, written

WINDOW = 13
#: Benchmark text searched at a time; its search keys take some hundred times as much memory.
BLOCK_BYTES = 2 << 20
#: Lower case for A-Z, a space for every other ASCII byte that is no letter or digit.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)

MATCHES_TYPE = "array<struct<item_id:string, item_start:int, doc_start:int, n_words:int>>"
REPORT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, item_ids array<string>, contaminated boolean, "
    f"matches {MATCHES_TYPE}"
)
#: The column with the matches of the blocks searched before, and the one that numbers the documents.
EARLIER, ROW = "benchmark_matches", "benchmark_row"


def words_of(text: bytes) -> list[bytes]:
    """The comparable words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


@dataclass
class Suffixes:
    """The benchmark's windows as sorted search keys, and where each occurs in the benchmark."""

    vocabulary: dict[bytes, int]
    first_pairs: np.ndarray
    keys: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    names: list[str | None]
    window: int


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text, at least one; a longer item is a block."""
    block: list[tuple[str | None, bytes]] = []
    size = 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        own = (text or "").encode()
        if block and size + len(own) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, own))
        size += len(own)
    yield block


def benchmark_suffixes(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> Suffixes:
    """Search keys for every ``window`` words of each item; a shorter item is one window.

    They are sent to every task. Items without words are left out.
    """
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    names: list[str | None] = []
    for item_id, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[start : start + window]), []).append((len(names), start))
        names.append(item_id)
    windows = sorted(found)
    rows = np.zeros((len(windows), window), np.int64)
    for row, words in zip(rows, windows):
        row[: len(words)] = words
    places = [place for words in windows for place in found[words]]
    pairs = rows[:, 0] * (len(vocabulary) + 1) + (rows[:, 1] if window > 1 else 0)
    lengths = np.array([len(words) for words in windows], np.int64)
    return Suffixes(
        vocabulary,
        np.unique(pairs),
        _as_keys(rows),
        _as_keys(np.where(np.arange(window) < lengths[:, None], rows, 2**32 - 1)),
        lengths,
        np.cumsum([0, *(len(found[words]) for words in windows)]),
        np.array([item for item, _ in places], np.int64),
        np.array([start for _, start in places], np.int64),
        names,
        window,
    )


def _occurrences(words: np.ndarray, searched: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every (benchmark window, position) at which ``words`` holds that window.

    Only suffixes that begin like some window enter the suffix array; no other can match.
    """
    width = searched.window
    padded = np.concatenate([words, np.zeros(width, words.dtype)])
    at = np.flatnonzero(words)
    base = len(searched.vocabulary) + 1
    follows = padded[at + 1] if width > 1 else 0
    begins = np.isin(padded[at] * base + follows, searched.first_pairs)
    if (searched.lengths == 1).any():
        begins |= np.isin(padded[at] * base, searched.first_pairs)
    at = at[begins]
    suffixes = _as_keys(padded[at[:, None] + np.arange(width)]) if len(at) else np.array([], searched.keys.dtype)
    order = np.argsort(suffixes, kind="stable")
    suffixes, at = suffixes[order], at[order]
    low = np.searchsorted(suffixes, searched.keys, "left")
    counts = np.searchsorted(suffixes, searched.ends, "right") - low
    which = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return which, at[low[which] + step]


def _longest(items: np.ndarray, starts: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Matches joined where windows continue each other: rows of (item, item start, position, words)."""
    order = np.lexsort((at, at - starts, items))
    items, starts, at, lengths = items[order], starts[order], at[order], lengths[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(items) != 0) | (np.diff(at - starts) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return np.stack([items[first], starts[first], at[first], at[last] - at[first] + lengths[last]], axis=1)


def judge(texts: list[bytes], searched: Suffixes, earlier: list[list[dict] | None]) -> list[dict]:
    """What each text of one shard shares with the benchmark; see :func:`contamination_report`.

    ``earlier`` has the matches that other blocks of the benchmark have in each text.
    """
    split = [words_of(text) for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    begin = np.cumsum(sizes + searched.window) - sizes - searched.window
    number = searched.vocabulary.get
    words = np.zeros(int((sizes + searched.window).sum()), np.int64)
    for start, own in zip(begin, split):
        words[start : start + len(own)] = np.fromiter((number(w, 0) for w in own), np.int64, len(own))
    which, at = _occurrences(words, searched) if len(searched.keys) else (np.array([], np.int64),) * 2
    change = np.bincount(at, minlength=len(words) + 1)
    change -= np.bincount(at + searched.lengths[which], minlength=len(words) + 1)
    for start, matches in zip(begin.tolist(), earlier):
        for match in matches or []:
            change[start + match["doc_start"]] += 1
            change[start + match["doc_start"] + match["n_words"]] -= 1
    hits = np.add.reduceat(np.append(np.cumsum(change)[:-1] > 0, False).astype(np.int64), begin) if len(begin) else []
    count = searched.first[which + 1] - searched.first[which]
    place = np.repeat(searched.first[which], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at, lengths = np.repeat(at, count), np.repeat(searched.lengths[which], count)
    reports = [
        {"n_words": int(n), "n_hit": int(hit), "contaminated": bool(hit > 0 and 20 * hit >= n), "matches": matches or []}
        for n, hit, matches in zip(sizes, hits, earlier)
    ]
    if len(at):
        for item, start, position, length in _longest(searched.items[place], searched.starts[place], at, lengths).tolist():
            doc = int(np.searchsorted(begin, position, "right")) - 1
            reports[doc]["matches"].append(
                {"item_id": searched.names[item], "item_start": start, "doc_start": position - int(begin[doc]), "n_words": length}
            )
    return reports


def _searched_before(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, Suffixes]:
    """``documents`` with the matches of every block of the benchmark but the last, and that block's search keys."""
    blocks = benchmark_blocks(benchmark, block_bytes)
    block = next(blocks)
    found: list[DataFrame] = []
    for following in blocks:
        if not found:
            documents = written(documents.withColumn(ROW, F.monotonically_increasing_id()), "benchmark-documents")
        found.append(written(_matches(documents, benchmark_suffixes(block, window)), "benchmark-matches"))
        block = following
    if found:
        together = reduce(DataFrame.unionAll, found).groupBy(ROW).agg(F.flatten(F.collect_list(EARLIER)).alias(EARLIER))
        documents = documents.join(together, ROW, "left").drop(ROW)
    else:
        documents = documents.withColumn(EARLIER, F.lit(None).cast(MATCHES_TYPE))
    return documents, benchmark_suffixes(block, window)


def _matches(documents: DataFrame, searched: Suffixes) -> DataFrame:
    """The matches of one block of the benchmark, for the documents that have any."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([r["matches"] or None for r in judge(utf8(batch), searched, [None] * batch.num_rows)], MATCHES)
            yield pa.RecordBatch.from_arrays([batch.column(ROW), found], [ROW, EARLIER]).filter(found.is_valid())

    return documents.select(ROW, "text").mapInArrow(search, f"{ROW} bigint, {EARLIER} {MATCHES_TYPE}")


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: its benchmark words, the items they come from and the longest matches.

    A word is hit when it lies in an occurrence of any benchmark window. A document is
    contaminated when at least one word and 5 % of its words are hit. A null or empty text
    has no words and is clean; a null ``item_id`` still counts hits but is not listed in
    ``item_ids``. Repeated documents are judged one by one. Other columns are ignored.
    """
    documents, searched = _searched_before(documents.select("doc_id", "text"), benchmark, window, block_bytes)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = judge(utf8(batch), searched, batch.column(EARLIER).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([r["n_words"] for r in found], pa.int64()),
                    pa.array([r["n_hit"] for r in found], pa.int64()),
                    pa.array([sorted({m["item_id"] for m in r["matches"]} - {None}) for r in found], pa.list_(pa.string())),
                    pa.array([r["contaminated"] for r in found], pa.bool_()),
                    pa.array([r["matches"] for r in found], MATCHES),
                ],
                ["doc_id", "n_words", "n_hit", "item_ids", "contaminated", "matches"],
            )

    return documents.mapInArrow(report, REPORT_SCHEMA)


MATCHES = pa.list_(
    pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("n_words", pa.int32())])
)


def without_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``documents`` with all their columns, without the contaminated ones."""
    searchable, searched = _searched_before(documents, benchmark, window, block_bytes)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = judge(utf8(batch), searched, batch.column(EARLIER).to_pylist())
            clean = pa.array([not r["contaminated"] for r in found], pa.bool_())
            yield batch.select([name for name in batch.schema.names if name != EARLIER]).filter(clean)

    return searchable.mapInArrow(keep, documents.schema)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document, with the hit items as a digest."""
    report = contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0)).alias("longest_match"),
    )

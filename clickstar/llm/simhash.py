"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

A fingerprint's 64 bits are cut into 32 segments, and the number of set bits in each is a
point in a 32-dimensional grid. Changing one bit moves the point by one step, so the
Manhattan distance of two points is never above the number of differing bits. Fingerprints
within 3 bits are thus within 3 steps: of any bands of segments, all but 3 have equal
counts. Points that agree in all but 3 bands share a grid cell. Those within 3 steps of each
other are compared bit by bit, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickstar.llm.common import slices, utf8, whole_groups
from clickstar.session import shared_folder
from clickstar.sources.tables import read_table, written

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
SEGMENTS = 32
#: Information in the bit count of a random two-bit segment, for judging how full cells get.
SEGMENT_BITS = 1.415
#: Comparisons per fingerprint that a finer grid should stay below.
COMPARISONS = 64


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned 64-bit integer.

    A bit is set when more than half of the shingles' hashes have it. A text without words
    has fingerprint 0; one shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    count = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def simhash_documents(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``print``, the fingerprint's 64 bits as a signed integer, of every whole text.

    A null text is an empty one; other columns are ignored.
    """

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([simhash(text, words_per_shingle) for text in utf8(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "print": prints})

    return documents.select("doc_id", "text").mapInArrow(fingerprint, "doc_id bigint, print bigint")


def grid_points(prints: np.ndarray) -> np.ndarray:
    """The points of fingerprints: each two-bit segment becomes 00, 01 or 11 for no, one or two set bits.

    So the Manhattan distance of two points is the number of bits in which these codes differ.
    """
    low, high = prints & np.uint64(0x5555555555555555), prints >> np.uint64(1) & np.uint64(0x5555555555555555)
    return low | high | (low & high) << np.uint64(1)


def _grid_masks(bands: int, most_bits: int) -> list[np.uint64]:
    """For each choice of all but ``most_bits`` bands, the bits of their segments."""
    segments = [sum(3 << 2 * s for s in band.tolist()) for band in np.array_split(np.arange(SEGMENTS), bands)]
    return [np.uint64(sum(chosen)) for chosen in combinations(segments, bands - most_bits)]


def _bands_for(prints: int, most_bits: int) -> int:
    """The coarsest grid in which random fingerprints meet few others."""

    def comparisons(bands: int) -> float:
        return prints * comb(bands, most_bits) / 2 ** (SEGMENT_BITS * SEGMENTS * (bands - most_bits) / bands)

    return next((b for b in range(most_bits + 2, 16) if comparisons(b) < COMPARISONS), 16)


def _tree_links(cells: np.ndarray, prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which are near each other in some cell.

    ``cells`` is sorted. Each fingerprint is compared with the next one of its cell, then
    the one after that and so on; cells whose members are all connected drop out. Only links
    between parts not yet connected are returned, so their number never exceeds that of the
    fingerprints.
    """
    known, number = np.unique(prints, return_inverse=True)
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    size = np.diff(np.append(first, len(cells)))
    last = np.repeat(first + size, size)
    root, links = np.arange(len(known)), []
    active, step = np.arange(len(cells)), 1
    active = active[active + 1 < last]
    points = grid_points(prints)
    while len(active):
        near = active[np.bitwise_count(points[active] ^ points[active + step]) <= most_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= most_bits]
        one, other = number[near], number[near + step]
        apart = root[one] != root[other]
        for a, b in zip(one[apart].tolist(), other[apart].tolist()):
            top_a, top_b = a, b
            while root[top_a] != top_a:
                top_a = root[top_a]
            while root[top_b] != top_b:
                top_b = root[top_b]
            if top_a != top_b:
                root[max(top_a, top_b)] = min(top_a, top_b)
                links.append((a, b))
        while (root[root] != root).any():
            root = root[root]
        step += 1
        active = active[active + step < last[active]]
        if step & (step - 1) == 0 and len(active):
            roots = root[number]
            joined = np.minimum.reduceat(roots, first) == np.maximum.reduceat(roots, first)
            active = active[~np.repeat(joined, size)[active]]
    return [(int(known[a]), int(known[b])) for a, b in links]


def near_print_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints in ``print`` which differ in at most ``most_bits`` bits.

    Takes distinct fingerprints. They are spread over the cells of the grid; a cell that
    many near copies share yields a tree of links, not all pairs.
    """
    masks = _grid_masks(_bands_for(prints.count(), most_bits), most_bits)
    salts = np.random.default_rng(1).integers(0, 1 << 63, len(masks), np.uint64)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = grid_points(batch.column("print").to_numpy().view(np.uint64))
            for mask, salt in zip(masks, salts):
                yield pa.RecordBatch.from_pydict({"cell": ((points & mask) ^ salt).view(np.int64), "print": batch.column("print")})

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells, own = table["cell"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            links = np.array(_tree_links(cells, own, most_bits), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1]})

    placed = prints.mapInArrow(place, "cell bigint, print bigint")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a bigint, b bigint")


def _all_settled(links: DataFrame) -> bool:
    """Whether each node hangs on one other, which hangs on none."""
    split = links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return split.isEmpty() and links.join(links.select(F.col("node").alias("component")), "component", "left_semi").isEmpty()


def lowest_linked(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node that links (a, b) lead to, for all nodes but the lowest.

    Every link runs from a node to a lower one. In turn, each node passes the lowest of its
    neighbours to those above it, then to those below it, until all nodes of a component
    hang on its lowest one. Each turn is checkpointed, and its joins read stored rows, so a
    node with very many links can be split.
    """
    shared_folder(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct().checkpoint()
    while not _all_settled(links):
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
        above = links.select(F.col("component").alias("node"), F.col("node").alias("above")).join(lowest, "node")
        raised = above.select(F.col("above").alias("node"), F.col("lowest").alias("component")).distinct().checkpoint()
        lowest = raised.groupBy("node").agg(F.min("component").alias("lowest"))
        below = raised.join(lowest, "node").where("component != lowest").select("component", "lowest")
        links = lowest.union(below).toDF("node", "component").distinct().checkpoint()
    return links


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, print and component_id, the smallest doc_id that links of near fingerprints lead to.

    Equal fingerprints are always linked. Repeated rows stay; a null doc_id joins the group
    of its text but never names it.
    """
    printed = written(simhash_documents(documents, words_per_shingle), "simhash")
    groups = written(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-groups")
    linked = lowest_linked(near_print_links(groups.select("print"), most_bits))
    joined = groups.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    joined = written(joined, "simhash-components")
    # Stored, so that the component of very many fingerprints can be split in the next join.
    smallest = written(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-names")
    named = joined.join(smallest, "component").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash of three-word shingles."""
    grouped = near_duplicate_groups(read_table(spark, folder, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")

"""Document fingerprints from content-defined chunks, which survive insertions and cuts.

A rolling gear hash over the UTF-8 bytes places chunk borders where the content says so,
with normalised sizes: borders are rare before the usual chunk size and frequent after it.
A fingerprint lists the digest and length of each distinct chunk. Two fingerprints are as
alike as the share of the smaller text's chunk bytes that the other one also has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from clickstar.llm.common import slices, with_ordered_part
from clickstar.sources.tables import read_table

SMALLEST, USUAL, LARGEST = 32, 80, 320
#: A border's hash is below the first limit before the usual size, and below the second after it.
RARE, FREQUENT = np.uint32((1 << 32) // 256), np.uint32((1 << 32) // 32)
#: One fixed random number per byte value.
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, np.uint32)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the 32 bytes that end at each position."""
    hashes = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprint of each UTF-8 text: distinct chunks as ``digest:length``, sorted; empty for none."""
    joined = b"".join(texts)
    hashes = _gear_hashes(np.frombuffer(joined, np.uint8))
    frequent = np.flatnonzero(hashes < FREQUENT) + 1
    rare = (np.flatnonzero(hashes < RARE) + 1).tolist()
    frequent = frequent.tolist()
    found, start = [], 0
    rare.append(len(joined) + LARGEST)
    frequent.append(len(joined) + LARGEST)
    for text in texts:
        end, chunks = start + len(text), set()
        while start < end:
            border = rare[bisect_left(rare, start + SMALLEST)]
            if border >= start + USUAL:
                border = min(frequent[bisect_left(frequent, start + USUAL)], start + LARGEST)
            border = min(border, end)
            chunks.add(f"{xxh64_hexdigest(joined[start:border])}:{border - start}")
            start = border
        found.append(",".join(sorted(chunks)))
    return found


def likeness(one: str, other: str) -> float:
    """Share of the smaller text's distinct chunk bytes that both have; two empty texts are alike."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    left, right = set(one.split(",")), set(other.split(","))
    weight = lambda chunks: sum(int(chunk[17:]) for chunk in chunks)
    return weight(left & right) / min(weight(left), weight(right))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """The fingerprint of every whole text: doc_id, n_chars and fingerprint.

    A null or empty text has an empty fingerprint; equal texts have equal ones. Other
    columns are ignored.
    """

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                    "fingerprint": fingerprints([text.encode() for text in texts]),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(fingerprint, "doc_id bigint, n_chars bigint, fingerprint string")


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and next_text, the text of the document with the next doc_id; after the last comes the first.

    Rows are split into ranges of doc_id, one task each. The first document of each range
    is also sent to the range before it, so no task needs another's rows. Null texts are
    empty. Equal doc_ids follow each other in the order of their texts.
    """
    spark = documents.sparkSession
    placed, parts = with_ordered_part(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # One row per range.
    firsts = sorted(placed.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first")).collect())
    ends = [(row["first"].doc_id, firsts[i - 1].part) for i, row in enumerate(firsts)]
    ends = spark.createDataFrame(ends, "first_id bigint, ends int")
    places = F.array_compact(
        F.array(
            F.struct("part", F.lit(False).alias("is_end")),
            F.when(F.col("ends").isNotNull(), F.struct(F.col("ends").alias("part"), F.lit(True).alias("is_end"))),
        )
    )
    rows = placed.join(F.broadcast(ends), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    rows = rows.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in slices(batches):
            own = batch.filter(pc.invert(batch.column("is_end")))
            ids, texts = own.column("doc_id").to_pylist(), own.column("text").to_pylist()
            if waiting:
                ids, texts = [waiting[0], *ids], [waiting[1], *texts]
            after = texts[1:]
            if own.num_rows < batch.num_rows and ids:
                after.append(batch.column("text")[own.num_rows].as_py())
            waiting = (ids[-1], texts[-1]) if len(after) < len(ids) else None
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(ids[: len(after)], pa.int64()), "text": texts[: len(after)], "next_text": pa.array(after, pa.string())}
            )

    in_order = rows.repartitionById(parts, "part").sortWithinPartitions("is_end", "doc_id", "text")
    return in_order.mapInArrow(follow, "doc_id bigint, text string, next_text string")


def compare_edited(documents: DataFrame) -> DataFrame:
    """How fingerprints react when the second half of each text is replaced by the next text's beginning.

    One row per document: its fingerprint, the edited text's, and how alike the document is
    to the edited text and to the next document.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, following = (pc.fill_null(batch.column(c), "").to_pylist() for c in ("text", "next_text"))
            edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, following)]
            own, changed, after = (fingerprints([t.encode() for t in group]) for group in (texts, edited, following))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                    "edited": edited,
                    "fingerprint": own,
                    "edited_fingerprint": changed,
                    "near_edited": pa.array(map(likeness, own, changed), pa.float64()),
                    "near_next": pa.array(map(likeness, own, after), pa.float64()),
                }
            )

    return with_next_text(documents).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited copy and to its neighbour."""
    compared = compare_edited(read_table(spark, folder, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )

"""Token-id files: the tokenized corpus in document order, compressed by the range coder.

A file set is a folder of Parquet files. Each row holds a run of whole documents: their ids
in ascending order, their token counts, and all their token ids as independent,
checksummed blocks (see :mod:`clickstar.llm.range_coder`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import slices, with_ordered_part
from clickstar.llm.range_coder import decode, encode
from clickstar.llm.tokens import default_tokenizer, word_tokenizer
from clickstar.session import new_work_folder
from clickstar.sources.tables import read_table

END_ID = 2
#: Token ids of one row; a longer document has a row of its own.
ROW_IDS = 8_000_000
FILE_SCHEMA = "part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, blocks binary"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize every whole text, append ``end_id``, and write the ids in ascending doc_id order.

    A null text has only the end id. Documents with the same doc_id keep the order of their
    texts; those without one come first. Other columns are ignored.
    """
    placed, parts = with_ordered_part(documents.select("doc_id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def row(part: int, before: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(ids), "<u4")
        sizes = [len(own) // 4 for own in ids]
        values = [[part], [before], [len(joined)], [doc_ids], [sizes], [encode(joined)]]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = ["part", "ids_before", "n_ids", "doc_ids", "n_tokens", "blocks"]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        part, before, held = 0, 0, 0
        doc_ids, ids = [], []
        for batch in slices(batches):
            part = batch.column("part")[0].as_py()
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                if held and held + len(own) // 4 >= ROW_IDS:
                    yield row(part, before, doc_ids, ids)
                    before, held, doc_ids, ids = before + held, 0, [], []
                doc_ids.append(doc_id)
                ids.append(own + end)
                held += len(own) // 4 + 1
        if held:
            yield row(part, before, doc_ids, ids)

    in_order = placed.repartitionById(parts, "part").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(write, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before it) and its ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per part: as many as the files were written with.
    sizes = {row.part: row.n for row in files.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, sizes, blocks in zip(
                *(batch.column(c).to_pylist() for c in ("part", "ids_before", "doc_ids", "n_tokens", "blocks"))
            ):
                data = pa.py_buffer(decode(blocks).astype("<u4").tobytes())
                ends = np.cumsum([0, *sizes])
                for low in range(0, len(doc_ids), 4096):
                    high = min(low + 4096, len(doc_ids))
                    offsets = pa.py_buffer(((ends[low : high + 1] - ends[low]) * 4).astype(np.int64).tobytes())
                    own = data.slice(int(ends[low]) * 4, int(ends[high] - ends[low]) * 4)
                    ids = pa.Array.from_buffers(pa.large_binary(), high - low, [None, offsets, own]).cast(pa.binary())
                    begin = pa.array(ends[low:high] + before + starts[part], pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids[low:high], pa.int64()), begin, ids], ["doc_id", "start", "ids"])

    return files.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum as read back."""
    path = new_work_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    read = read_token_files(spark, path)
    return read.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

"""Hard negatives against plain integer products; archives against what was put into them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from clickstar.llm import archive, negatives
from clickstar.session import new_work_folder

draw = random.Random(5)
VECTORS = "vec_id bigint, label int, embedding array<float>, anchor string, row int, score double"


def vector_rows(count=400, width=6):
    """Made-up vectors with ties, repeated rows and rows that can't be scored."""
    rows = [(i, i % 3, [draw.randint(-8, 8) / 16 for _ in range(width)]) for i in range(count)]
    rows += [rows[10], (500, None, [0.5] * width), (501, 1, None), (502, 1, [0.5, None]), (503, 2, [math.nan] * width)]
    rows += [(504, 0, [math.inf] * width), (None, 1, [0.5] * width), (505, 1, [0.25, 0.5]), (506, 2, []), (507, 9, [0.5] * width)]
    return [(*row, "x", 1, 0.5) for row in rows]


def expected_negatives(rows, positives=5, kept=10):
    known = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, label, v, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, vector in known:
        if anchor % 20:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in known)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:kept]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    rows = vector_rows()
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = negatives.mine_hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows)


def test_no_vectors_have_no_negatives(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert negatives.mine_hard_negatives(empty, empty).collect() == []


def test_scores_of_large_numbers_are_exact():
    random_numbers = np.random.default_rng(1)
    left, right = (random_numbers.integers(-(10**6), 10**6, (9, 700)).astype(float) for _ in range(2))
    primes = negatives.primes_for(700 * 10**12)
    exact = negatives.exact_scores(*([negatives.remainders(v, p) for p in primes] for v in (left, right)), primes)
    assert (exact == left.astype(np.int64) @ right.astype(np.int64).T).all()
    with pytest.raises(ValueError):
        negatives.primes_for(2.0**62)


PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (2, "http://b.example/", "<p>same</p>"),
    (3, "http://c.example/\r\nWARC-Type: response", "<p>same</p>"),
    (4, None, None),
    (5, "http://e.example/", ""),
    (6, "http://f.example/", "é 日本\r\n\r\nWARC/1.1\r\n" * 3),
    (6, "http://f.example/", "another page with the same id"),
    (7, "http://g.example/", "twice"),
    (7, "http://g.example/", "twice"),
    (None, "http://h.example/", "<p>same</p>"),
    (None, "http://i.example/", "no id"),
]


@pytest.fixture(scope="module")
def stored(spark):
    folder = new_work_folder(spark, "archive-test")
    rows = [(*page, "extra", b"extra") for page in PAGES]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string, header string, payload binary"), folder)
    return folder


def test_archived_pages_come_back(spark, stored):
    back = sorted(map(tuple, archive.read_pages(spark, stored).collect()), key=str)
    assert back == sorted(((i, url, html or "") for i, url, html in PAGES), key=str)
    assert archive.read_payloads(spark, stored).count() == 6


def test_records_refer_to_the_largest_page_of_a_payload(spark, stored):
    found = sorted(((r.page_id, r.record_type, r.refers_to) for r in archive.read_records(spark, stored).collect()), key=str)
    wanted = [(1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (4, "revisit", 5), (5, "response", None)]
    wanted += [(6, "response", None)] * 2 + [(7, "response", None)] * 2 + [(None, "revisit", 3), (None, "response", None)]
    assert found == sorted(wanted, key=str)


def test_exported_files_are_valid_warc(spark, stored):
    target = new_work_folder(spark, "warc-test")
    archive.export_warc(spark, stored, target)
    payloads, types = [], []
    for path in Path(target).glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            block, end, data = (data[: int(fields[b"Content-Length"])], data[int(fields[b"Content-Length"]) :][:4], data[int(fields[b"Content-Length"]) + 4 :])
            assert (header[:8], end) == (b"WARC/1.1", b"\r\n\r\n")
            types.append(fields[b"WARC-Type"])
            if fields[b"WARC-Type"] == b"response":
                payloads.append(block.split(b"\r\n\r\n", 1)[1])
                assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(hashlib.sha1(payloads[-1]).digest())
    assert (len(types), types.count(b"revisit")) == (len(PAGES), 4)
    assert set(payloads) == {(html or "").encode() for *_, html in PAGES}


def test_small_payloads_are_never_revisited(spark):
    folder = new_work_folder(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(PAGES, "page_id bigint, url string, html string"), folder, smallest_revisit=6)
    types = {(r.page_id, r.record_type) for r in archive.read_records(spark, folder).collect()}
    assert {(1, "revisit"), (3, "response"), (4, "response"), (5, "response")} <= types
    assert archive.read_pages(spark, folder).count() == len(PAGES)


def test_a_damaged_payload_stops_the_reader(spark, stored):
    folder = new_work_folder(spark, "archive-test")
    damaged = archive.read_payloads(spark, stored).selectExpr("payload_key", "cast('other' as binary) as payload")
    damaged.write.parquet(f"{folder}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.read_payloads(spark, folder).collect()


def test_an_empty_table_makes_an_empty_archive(spark):
    folder = new_work_folder(spark, "archive-test")
    archive.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert archive.read_records(spark, folder).count() == archive.read_pages(spark, folder).count() == 0


def test_pages_table_is_reported_from_the_archive(spark, sf0001):
    found = {r.page_id: r for r in archive.archived_pages(spark, sf0001).collect()}
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    largest = {page.html: max(p.page_id for p in pages if p.html == page.html) for page in pages}
    for page in pages:
        data, response = (page.html or "").encode(), largest[page.html]
        kind = ("response", None) if response == page.page_id else ("revisit", response)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert tuple(found[page.page_id]) == (page.page_id, len(data), digest, *kind)
    assert len(found) == len(pages)

"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clickstar.llm import search

draw = random.Random(11)
WORDS = [f"{a}{b}" for a in ("al", "Be", "çi", "do9", "日本") for b in ("n", "R", "s", "ta", "u", "vö")]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_documents(count=300):
    texts = [" ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.randint(1, 80))) for _ in range(count)]
    texts += [None, "", " .,;\n", texts[3], texts[3], "word " * 3000, "aln" * 2000, "aln-Ber_aln\x00Ber", "ALN", "É é"]
    return [(i * 3 if i != 7 else None, text, "x", 1, 2) for i, text in enumerate(texts)]


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items, k):
    counted = [(i if i is not None else -(2**63), Counter(terms(text))) for i, text, *_ in documents]
    n, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, query in wanted.items():
        scored = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in query
                if t in c
            )
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc if doc > -(2**63) else None, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


ITEMS = [(1, "aln ber, çis"), (2, " ".join(WORDS)), (3, None), (4, "missing"), (None, "É"), (5, "do9ta"), (5, "日本vö aln"), (6, "ALN aln")]


@pytest.mark.parametrize("shard_bytes, block_bytes", [(8 << 20, 1 << 20), (3000, 1)])
def test_ranking_equals_brute_force(spark, monkeypatch, shard_bytes, block_bytes):
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", block_bytes)
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score string, rank int, item_id int").repartition(3)
    items = spark.createDataFrame([(*item, 0) for item in ITEMS], "item_id int, text string, doc_id int")
    found = search.search_documents(documents, items, 20, shard_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, ITEMS, 20)


def test_rare_terms_have_more_cells_than_points():
    rows = np.arange(40)
    treap = search.Treap.build(rows, rows % 40, np.ones(40, int), np.full(40, 9000), 40)
    assert len(treap.quarters) > len(treap.counts)
    found, scores = search.best_documents(treap, np.array([3, 17]), np.array([2, 5]), np.full(40, 100), 1, 1)
    assert (found.tolist(), scores.tolist()) == ([17], [5 * (10**9 // 3000)])


def test_empty_tables_give_no_ranks(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert search.search_documents(documents, items).count() == 0
    some = spark.createDataFrame([(1, "aln")], "doc_id bigint, text string")
    assert search.search_documents(some, items.where("false")).count() == 0

"""Every corpus operator against a brute-force version on small, made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickstar.llm import (
    decontamination,
    fingerprints,
    language,
    packing,
    quality,
    range_coder,
    simhash,
    substrings,
    token_counts,
    token_files,
    toxicity,
)
from clickstar.llm.tokens import WordTokenizer, default_tokenizer

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll lagoon marsh north ocean pines".split()
draw = random.Random(7)
PROSE = [" ".join(draw.choices(WORDS, k=n)) for n in (60, 90, 45, 200, 30)]
#: Made-up odd texts: null, empty, blank, repeated, special strings, no letters, one long word.
TEXTS = [None, "", " \n\t ", *PROSE, PROSE[0], PROSE[3] + " once more", "A <|endoftext|> b’s don't", "12 34!", "x" * 5000, "Ünïcode  日本語 é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en" if i % 2 else None, None, "extra", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept_text string, n_words int")


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [("a", " ".join(PROSE[0].split()[5:25])), ("b", "ünïcode 日本語"), ("c", None), (None, ""), ("a", "12 34")]
    return spark.createDataFrame(items, "item_id string, text string")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def expected_repeats(texts, window=20):
    seen, kept = set(), []
    for text in texts:
        words = (text or "").encode().split()
        hit = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                hit[i : i + window] = [True] * window
            seen.add(key)
        kept.append(b" ".join(w for w, h in zip(words, hit) if not h).decode())
    return kept


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeated_passages_go(docs, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    got = by_id(substrings.remove_repeats(docs.select("doc_id", "text")))
    assert [got[i * 3].kept_text for i in range(len(TEXTS))] == expected_repeats(TEXTS)


def test_tokenizer_learns_a_word_once_whatever_its_case_and_punctuation():
    encoder = WordTokenizer(default_tokenizer())
    encoder.encode(pa.array(["Harbour harbour, (HARBOUR) harbour!", "\nÉCLUSE écluse; 12harbour12"]))
    assert [sum(word in part for part in encoder.known) for word in (b"harbour", "écluse".encode())] == [1, 1]


def test_tokenizer_agrees_with_the_library_on_mixed_characters():
    # Made-up mixtures, special strings among them.
    characters = [*"aBzÉßÜÿ×÷'’17٣½.,!<|_-=KİΣжЖ中한😀ªµ \n\t\x00\x1c\x85\xa0\u2003\u200b\u3000\u0301\u0308\u0338", "'s", "'LL", "<|endoftext|>"]
    pick = random.Random(0)
    texts = [None, "", " ", *("".join(pick.choices(characters, k=pick.randrange(12))) for _ in range(5000))]
    library = Tokenizer.from_file(default_tokenizer())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(default_tokenizer()).encode(pa.array(texts))]
    assert got == [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_files_give_back_the_ids_in_order(docs, spark, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), default_tokenizer())
    got, start = by_id(token_files.read_token_files(spark, str(tmp_path / "files"))), 0
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i * 3].start, np.frombuffer(got[i * 3].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [5], [524287] * 3000, list(range(0, 60000, 7)), [1, 2, 3] * 2000])
def test_range_coder_round_trip_and_damage(ids):
    data = range_coder.encode(np.array(ids, np.uint32))
    assert range_coder.decode(data).tolist() == ids
    assert range_coder.decode(data, 1, 2).tolist() == ids[2048:4096]
    if ids:
        damaged = bytearray(data)
        damaged[-5] ^= 255
        with pytest.raises(ValueError):
            range_coder.decode(bytes(damaged))


def test_range_coder_comes_close_to_the_entropy_of_single_ids():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    # The table of ids takes 8 % here, and predictions that random ids can't keep about as much.
    assert len(range_coder.encode(ids.astype(np.uint32))) < 1.2 * len(ids) * -(share * np.log2(share)).sum() / 8


def test_range_coder_rejects_ids_beyond_its_limit():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([524288], np.uint32))


def test_token_counts_hold_at_every_prefix(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    got = by_id(token_counts.count_tokens(docs, path, limit=20, keep_prefixes=True))
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert got[i * 3].n_tokens == count(text)
        if len(text) < 700:
            prefixes = [count(text[:n]) for n in range(1, len(text) + 1)]
            assert got[i * 3].prefix_tokens == prefixes
            assert got[i * 3].fitting_chars == max((n for n, c in enumerate(prefixes, 1) if c <= 20), default=0)


def test_fingerprints_follow_the_next_document(docs):
    got = by_id(fingerprints.compare_edited(docs))
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        assert got[i * 3].edited == text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[i * 3].fingerprint == fingerprints.fingerprints([text.encode()])[0]
    shifted = fingerprints.fingerprints([PROSE[3].encode(), b"some words before " + PROSE[3].encode()])
    assert fingerprints.likeness(*shifted) > 0.5


def test_near_prints_connect_like_all_pairs(spark):
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 300, np.uint64)
    near = [p ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, n, replace=False))) for p in prints[:100] for n in (1, 3, 4)]
    prints = np.unique(np.concatenate([prints, np.array(near, np.uint64)]))
    links = simhash.near_print_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print bigint")).collect()

    def groups(pairs):
        parent = {int(p): int(p) for p in prints}
        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            parent[b] = a
        return {x: top(x) for x in parent}

    pairs = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ a) <= 3]]
    assert groups([(a % 2**64, b % 2**64) for a, b in links]) == groups(pairs)


def test_grid_points_are_never_further_apart_than_fingerprints():
    draw = np.random.default_rng(5)
    one, other = draw.integers(0, 1 << 64, (2, 2000), np.uint64)
    other[:1000] = one[:1000] ^ (np.uint64(1) << draw.integers(0, 64, 1000, np.uint64))
    segments = lambda prints: np.unpackbits(prints.view(np.uint8)).reshape(-1, 32, 2).sum(axis=2, dtype=np.int64)
    steps = np.abs(segments(one) - segments(other)).sum(axis=1)
    assert (np.bitwise_count(simhash.grid_points(one) ^ simhash.grid_points(other)) == steps).all()
    assert (steps <= np.bitwise_count(one ^ other)).all()


def test_links_lead_to_the_lowest_node(spark):
    own = random.Random(11)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(500, n) for n in range(501, 900)] + [(-7, 700), (950, 950)]
    own.shuffle(pairs)
    got = {tuple(r) for r in simhash.lowest_linked(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {(n, 0) for n in range(1, 61)} | {(n, -7) for n in range(500, 900)}


@pytest.mark.parametrize("pairs", [[(5, 1), (5, 2)], [(9, 3), (8, 3), (9, 1), (8, 2)], None])
def test_components_match_a_search_from_every_node(spark, pairs):
    own = random.Random(5)
    pairs = pairs or [(own.randrange(300), own.randrange(300)) for _ in range(170)]
    near = {}
    for a, b in pairs:
        near.setdefault(a, {a}).add(b)
        near.setdefault(b, {b}).add(a)
    expected = {}
    for node in near:
        reached, ahead = {node}, [node]
        while ahead:
            new = near[ahead.pop()] - reached
            reached |= new
            ahead += new
        expected[node] = min(reached)
    rows = simhash.lowest_linked(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, rows)) == sorted((n, low) for n, low in expected.items() if n != low)


def test_language_sample_takes_each_text_once(spark):
    rows = [("en", PROSE[0])] * 500 + [("en", f"{PROSE[1]} {word}") for word in WORDS] + [("de", "straße über"), (None, "x"), ("de", None)]
    labelled = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    model = language.learn_languages(labelled, texts_per_language=17, landmarks=40)
    assert model.languages == ["de", "en"] and model.predict([PROSE[0], "über straße"])[0] == ["en", "de"]


def test_copies_share_a_group(docs):
    got = by_id(simhash.near_duplicate_groups(docs))
    assert got[0].component_id == got[3].component_id == got[6].component_id == 0
    assert got[3 * TEXTS.index(PROSE[0], 4)].component_id == 3 * TEXTS.index(PROSE[0])


def test_packing_holds_every_id_once_without_padding(docs):
    pieces = packing.pack_documents(docs, default_tokenizer(), window=64).collect()
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.setdefault(piece.sequence_id, 0) == piece.offset
        sequences[piece.sequence_id] += piece.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i * 3), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_looks_up_all_terms_of_a_seed():
    seed = np.repeat(np.arange(100, 140), np.arange(40, 0, -1))  # the ids that weigh least come last
    others = [np.arange(1000 + 50 * i, 1050 + 50 * i) for i in range(5)]
    related = np.array([139] * 50)
    pieces = packing.pack_shard([seed, *others, related], window=1024)
    assert [document for document, *_ in pieces][:2] == [0, 6]


def test_packing_brings_copies_from_all_partitions_together(spark):
    own = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join("".join(own.choices(letters, k=5)) for _ in range(12)) for _ in range(200)]
    rows = [(copy * 1000 + i, text) for copy in range(4) for i, text in enumerate(texts)]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id bigint, text string")
    windows = {}
    for piece in packing.pack_documents(apart, default_tokenizer(), window=256).collect():
        windows.setdefault(piece.doc_id, set()).add(piece.sequence_id)
    together = [bool(windows[i] & windows[copy * 1000 + i]) for i in range(200) for copy in (1, 2, 3)]
    assert sum(together) > 0.7 * len(together)


def test_benchmark_passages_are_found(docs, benchmark):
    got = by_id(decontamination.contamination_report(docs, benchmark))
    items = [" ".join(PROSE[0].split()[5:25]), "ünïcode 日本語", "12 34"]
    split = lambda text: [w.decode() for w in decontamination.words_of((text or "").encode())]
    for i, text in enumerate(TEXTS):
        words, hit = split(text), set()
        for item in map(split, items):
            size = min(13, len(item))
            windows = {tuple(item[s : s + size]) for s in range(len(item) - size + 1)}
            hit |= {j for s in range(len(words) - size + 1) if tuple(words[s : s + size]) in windows for j in range(s, s + size)}
        assert (got[i * 3].n_words, got[i * 3].n_hit) == (len(words), len(hit))
    assert max(m.n_words for m in got[9].matches) == 20
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {k for k, r in got.items() if not r.contaminated}


def test_benchmark_in_blocks_gives_the_same_report(docs, benchmark):
    def report(**options):
        rows = decontamination.contamination_report(docs, benchmark, **options).collect()
        return {r.doc_id: (*r[1:5], sorted(map(str, r.matches))) for r in rows}

    assert report(block_bytes=1) == report()
    kept = decontamination.without_contaminated(docs, benchmark, block_bytes=1)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in report().items() if not r[3]}


def test_classifiers_do_well_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    guessed = language.document_languages(spark, folder).where("held_out").join(documents, "doc_id")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    found, false = scored.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert found > 0.5 and false < 0.03
    training = labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 0)
    kept = quality.score_quality(documents, quality.learn_quality(documents, training)).join(labels.subtract(training), "doc_id")
    assert kept.agg(F.avg((F.col("quality_kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_operators_take_empty_tables(docs, benchmark, spark, tmp_path):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [
        substrings.remove_repeats(none.select("doc_id", "text")),
        simhash.near_duplicate_groups(none),
        fingerprints.compare_edited(none),
        packing.pack_documents(none, default_tokenizer()),
        decontamination.contamination_report(none, benchmark),
        language.identify_languages(none, language.learn_languages(none)),
        toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)),
        quality.score_quality(none, quality.learn_quality(none, labels)),
    ]
    token_files.write_token_files(none, str(tmp_path / "files"), default_tokenizer())
    assert [df.count() for df in [*results, token_files.read_token_files(spark, str(tmp_path / "files"))]] == [0] * 9


def test_repeated_rows_keep_the_words_of_their_document(spark):
    rows = [(1, PROSE[0], 1), (1, PROSE[0], 2), (2, PROSE[0] + " more", 3), (2, PROSE[0] + " more", 4)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, _repeats int").repartition(4, "_repeats")
    kept = {r._repeats: r.kept_text for r in substrings.remove_repeats(table).collect()}
    assert kept == {1: PROSE[0], 2: PROSE[0], 3: "more", 4: "more"}
    together = {r._repeats: r.kept_text for r in substrings.remove_repeats(table.coalesce(1)).collect()}
    assert together == kept


def test_columns_with_the_names_of_quality_scores_are_replaced(spark):
    table = spark.createDataFrame([(1, PROSE[0], "s", "en", 7, 8, 9)], "doc_id bigint, text string, source string, lang string, site_n int, quality_kept int, site_share int")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    (row,) = quality.score_quality(table, quality.learn_quality(table, labels)).collect()
    assert (row.site_n, type(row.quality_kept), type(row.site_share)) == (7, bool, float)


#: Made-up documents: prose, a copy in capitals, one that quotes another at length, one that quotes the benchmark, odd rows.
LONG = [" ".join(draw.choices(WORDS, k=150)) for _ in range(4)]
STAGED = [
    (1, LONG[0]), (2, LONG[0].upper()), (3, LONG[1]), (4, LONG[2] + " " + " ".join(LONG[1].split()[:60])), (5, LONG[3]), (6, None), (7, ""),
]


def test_each_pipeline_stage_removes_what_it_is_for(spark, sf0001, tmp_path):
    extra = "n_chars bigint, kept_text int, quality_kept string, site_n string"
    docs = spark.createDataFrame([(i, t, "s", "en", len(t or ""), i, "a", "b") for i, t in STAGED], f"doc_id bigint, text string, source string, lang string, {extra}")
    spark.createDataFrame([("x", LONG[3])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name in ("quality", "near duplicates", "repeated passages", "benchmark"):
        docs = stages[name](spark, docs, str(tmp_path)).cache()
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert all(set(rows) <= {i for i, _ in STAGED} for rows in kept.values())
    assert set(kept["quality"]) - set(kept["near duplicates"]) == {2, 7}
    cut = kept["repeated passages"][4]
    assert (cut.text, cut.n_chars, cut.kept_text, cut.quality_kept, cut.site_n) == (LONG[2], len(LONG[2]), 4, "a", "b")
    assert set(kept["repeated passages"]) - set(kept["benchmark"]) == {5}
    packed = stages["packing"](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {1, 3, 4, 6}
    assert stages["packing"](spark, docs.where("false"), str(tmp_path)).count() == 0


def test_pipeline_packs_what_each_stage_keeps(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 100 < packed.select("doc_id").distinct().count() < 200

"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the mean of its character n-gram vectors, a span of a few words the mean of its
words, and a linear softmax over that mean tells toxic spans from clean ones. Vectors and
softmax are trained together, so an unseen misspelling is judged by the n-grams that it
shares with known words. A document is as toxic as its most toxic span; which span of a
toxic document that is, is learned in turns with the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import slices
from clickstar.sources.tables import read_table

NGRAMS = range(3, 7)
SLOT_BITS = 17
DIMENSIONS = 8
SPAN = 3
#: Labelled documents of each kind to learn from, and the longest of them in bytes.
LEARN_ROWS = 2_500
LEARN_BYTES = 20_000
TURNS = 3
#: N-grams in fewer of the learned documents share one vector, so that none is learned by heart.
COMMON = 5
#: Words whose scores a worker keeps.
REMEMBERED = 500_000
#: A space for every ASCII byte that is no letter.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters."""
    return (text or "").lower().encode("utf-8", "replace").translate(LETTERS).split()


def word_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, slot) of every word of ``words`` and of its n-grams, framed by spaces."""
    line = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    borders = np.flatnonzero(line == 32)
    number = np.cumsum(line == 32) - 1  # of the word that a position is in; its first space belongs to it
    points = (line.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    rolled, owners = points, [np.arange(len(words))]
    slots = [np.fromiter(map(crc32, words), np.int64, len(words)) >> (32 - SLOT_BITS)]
    for size in range(2, max(NGRAMS) + 1):
        rolled = rolled[:-1] * np.uint64(0x2545F4914F6CDD1D) + points[size - 1 :]
        if size in NGRAMS and len(rolled):
            own = number[: len(rolled)]
            inside = np.arange(len(rolled)) + size - 1 <= np.append(borders, len(line))[own + 1]
            mixed = (rolled[inside] ^ (rolled[inside] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            owners.append(own[inside])
            slots.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(slots)


def _span_means(scores: np.ndarray) -> np.ndarray:
    """Mean of every ``SPAN`` consecutive scores; a shorter text is one span."""
    if len(scores) <= SPAN:
        return scores.mean(keepdims=True) if len(scores) else np.zeros(1)
    total = np.cumsum(np.append(0, scores))
    return (total[SPAN:] - total[:-SPAN]) / SPAN


@dataclass
class ToxicityModel:
    """What each n-gram slot adds to the log-odds of a span, and how a document's odds follow."""

    slots: np.ndarray
    scale: float
    shift: float
    known: dict[bytes, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The mean n-gram value of each word."""
        owners, slots = word_ngrams(words)
        return np.bincount(owners, self.slots[slots], len(words)) / np.maximum(np.bincount(owners, minlength=len(words)), 1)

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """The chance of each text to be toxic."""
        split = [words_of(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, self.word_scores(new).tolist()))
        score = self.known.__getitem__
        worst = [_span_means(np.fromiter(map(score, words), np.float64, len(words))).max() for words in split]
        return 1 / (1 + np.exp(-np.clip(self.scale * np.array(worst) + self.shift, -30, 30)))


def _train(spans: np.ndarray, toxic: np.ndarray, grams: tuple[np.ndarray, np.ndarray], seed: int) -> np.ndarray:
    """Train vectors and softmax on spans of word numbers; returns the value of each n-gram slot.

    ``grams`` holds the slots of all words one after another, and where each word begins.
    """
    slots, begin = grams
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << SLOT_BITS, DIMENSIONS)).astype(np.float32)
    softmax = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    shift, seen, softmax_seen = np.zeros(2, np.float32), np.full((1 << SLOT_BITS, 1), 1e-8, np.float32), 1e-8
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
    for _ in range(6):
        for chosen in np.array_split(draw.permutation(len(spans)), max(1, len(spans) // 512)):
            words = spans[chosen].ravel()
            size = begin[words + 1] - begin[words]
            first = np.cumsum(size) - size
            at = slots[np.repeat(begin[words] - first, size) + np.arange(size.sum())]
            share = np.repeat(1 / np.maximum(size, 1) / SPAN, size).astype(np.float32)[:, None]
            owner = np.repeat(np.repeat(np.arange(len(chosen)), SPAN), size)
            mean = np.stack([np.bincount(owner, column, len(chosen)) for column in (vectors[at] * share).T], axis=1)
            odds = mean @ softmax + shift
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.stack([~toxic[chosen], toxic[chosen]], axis=1)) * balance[chosen, None]
            slope = (error @ softmax.T).astype(np.float32)[owner] * share
            change = mean.T @ error / len(chosen)
            softmax_seen += (change**2).mean()
            softmax -= (0.1 * change / np.sqrt(softmax_seen)).astype(np.float32)
            shift -= (0.1 * error.mean(axis=0)).astype(np.float32)
            np.add.at(seen, at, (slope**2).mean(axis=1, keepdims=True))
            np.add.at(vectors, at, -0.2 * slope / np.sqrt(seen[at]))
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64)


def learn_toxicity(documents: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> ToxicityModel:
    """Fit the model on up to ``rows`` toxic and ``rows`` clean documents of at most ``LEARN_BYTES`` bytes.

    They are those with the smallest hash of doc_id. Without documents of both kinds every
    score is one half.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    short = documents.select("doc_id", "text").where(F.octet_length("text").between(1, LEARN_BYTES))
    learned = []
    for kind in (0, 1):
        # Twice the rows, as long documents drop out; the size stays bounded.
        ids = known.where(F.col("toxic") == kind).orderBy(*order).limit(2 * rows)
        learned += short.join(F.broadcast(ids), "doc_id").orderBy(*order).limit(rows).select("text", "toxic").collect()
    texts = [(words_of(row.text), bool(row.toxic)) for row in learned]
    texts = [(words, toxic) for words, toxic in texts if words]
    toxic = np.array([kind for _, kind in texts], bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << SLOT_BITS), 0.0, 0.0)
    vocabulary: dict[bytes, int] = {}
    coded = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words]) for words, _ in texts]
    owners, slots = word_ngrams(list(vocabulary))
    order = np.argsort(owners, kind="stable")
    grams = slots[order], np.append(0, np.cumsum(np.bincount(owners, minlength=len(vocabulary))))
    # First guess: n-grams that more toxic than clean documents have.
    common = np.ones((2, 1 << SLOT_BITS))
    for words, kind in zip(coded, toxic):
        own = np.unique(words)
        size = grams[1][own + 1] - grams[1][own]
        at = np.repeat(grams[1][own] - np.cumsum(size) + size, size) + np.arange(size.sum())
        common[int(kind), np.unique(grams[0][at])] += 1
    usual = common.sum(axis=0) >= 2 + COMMON
    usual[0] = True
    grams = np.where(usual[grams[0]], grams[0], 0), grams[1]
    guess = np.where(usual, np.log(common[1] / common[0] * (~toxic).sum() / toxic.sum()), 0)
    judges = [ToxicityModel(guess, 1.0, 0.0)] * 2
    half = np.arange(len(coded)) % 2
    draw = np.random.default_rng(0)
    for turn in range(TURNS + 1):
        # The other half's model picks a document's spans, so it can't pick what it knows by heart.
        scores = [judge.word_scores(list(vocabulary)) for judge in judges]
        spans, kinds, halves, worst = [], [], [], np.zeros(len(coded))
        for i, (words, kind) in enumerate(zip(coded, toxic)):
            padded = np.resize(words, max(SPAN, len(words)))
            means = _span_means(scores[1 - half[i]][padded])
            worst[i] = means.max()
            if kind and turn and worst[i] < 0:
                continue  # nothing that makes it toxic is known yet
            starts = [int(means.argmax())] if kind else [int(means.argmax()), *draw.integers(0, len(means), 3)]
            spans += [padded[s : s + SPAN] for s in starts]
            kinds += [kind] * len(starts)
            halves += [half[i]] * len(starts)
        spans, kinds, halves = np.array(spans), np.array(kinds, bool), np.array(halves)
        if turn == TURNS:
            break
        trained = [_train(spans[halves == side], kinds[halves == side], grams, turn) for side in (0, 1)]
        judges = [ToxicityModel(np.where(usual, values, values[0]), 1.0, 0.0) for values in trained]
    values = (judges[0].slots + judges[1].slots) / 2
    model = ToxicityModel(values, 1.0, 0.0)
    middle, spread = worst.mean(), worst.std() + 1e-9
    inputs, weights = np.stack([(worst - middle) / spread, np.ones(len(worst))], axis=1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights += np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.1 * weights)
    model.scale, model.shift = float(weights[0] / spread), float(weights[1] - weights[0] * middle / spread)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text: doc_id, a score from 0 to 1, and predicted (1 from one half on).

    A null text, or one without letters, is scored like a span of words that say nothing.
    Equal texts get equal scores; other columns are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chances = model.chances(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").cast(pa.int64()), "score": chances, "predicted": (chances >= 0.5).astype(np.int32)}
            )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

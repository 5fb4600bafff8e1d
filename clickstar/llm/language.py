"""Language identification with a string kernel, Nyström landmarks and ridge regression.

The kernel of two texts is the number of character n-grams (one to four characters) that
both contain, divided by the geometric mean of how many each contains: a blended-spectrum
kernel of n-gram presence. Only n-grams of the landmark texts count. Kernel ridge
regression learns one score per language against the rest over the kernels to the
landmarks. A text's kernels to all landmarks times their weights equal its n-gram presence
times one matrix, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import slices, top_rows
from clickstar.sources.tables import read_table

ORDERS = range(1, 5)
#: N-grams share 2 to this power slots.
SLOT_BITS = 18
#: Labelled texts to learn from for each language, and how many of all are landmarks.
TEXTS_PER_LANGUAGE = 300
LANDMARKS = 240
RIDGE = 0.01
UNDETERMINED = "und"


def _characters(text: str) -> np.ndarray:
    """Lower-case code points; runs of characters that are no letters become one space."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points >= 97) & (points <= 122) | (points >= 170) & (points != 215) & (points != 247)
    points = np.where(letter, points, 32)
    return points[np.append(True, letter[1:] | letter[:-1])]


def ngram_slots(text: str) -> np.ndarray:
    """The slot of every n-gram of ``text``, repeats included."""
    points = _characters(text).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rolled, slots = points, []
    for order in ORDERS:
        if order > 1:
            rolled = rolled[:-1] * np.uint64(0x2545F4914F6CDD1D) + points[order - 1 :]
        mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        slots.append(mixed >> np.uint64(64 - SLOT_BITS))
    return np.concatenate(slots).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, the column of each known n-gram slot (0: unknown) and the weight of each column."""

    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def presence(self, slots: list[np.ndarray]) -> np.ndarray:
        """One row per text with 1 for every known n-gram among its slots, scaled to unit length."""
        rows = np.zeros((len(slots), len(self.weights)), np.float32)
        for row, own in zip(rows, slots):
            row[self.columns[own]] = 1
        rows[:, 0] = 0
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure it is, from 0 to 1."""
        names, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        read = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        for start in range(0, len(read), 64):
            chosen = read[start : start + 64]
            margins = self.presence([ngram_slots(texts[i]) for i in chosen]) @ self.weights
            odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
            best = margins.argmax(axis=1)
            sure[chosen] = 1 / odds.sum(axis=1)
            for i, language in zip(chosen, best):
                names[i] = self.languages[language]
        return names, sure


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit the classifier on up to ``texts_per_language`` different texts of each non-null ``lang``.

    The texts are those with the smallest hash, so any size of table gives an even sample.
    Hashes alone are ranked; then only the chosen texts are moved, one copy of each. Only
    the n-gram slots of that sample reach the driver, as one bit each.
    """

    def as_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = []
            for text in batch.column("text").to_pylist():
                bits = np.zeros(1 << SLOT_BITS, bool)
                bits[ngram_slots(text)] = True
                packed.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "rank": batch.column("rank"), "bits": packed})

    hashed = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    chosen = top_rows(hashed.select("lang", "hash").distinct(), ["lang"], [F.col("hash")], texts_per_language)
    rows = (
        # At most `texts_per_language` hashes of each language.
        hashed.join(F.broadcast(chosen), ["lang", "hash"])
        .groupBy("lang", "rank")
        .agg(F.min("text").alias("text"))
        .mapInArrow(as_bits, "lang string, rank int, bits binary")
        .orderBy("rank", "lang")
        .collect()
    )
    languages = sorted({row.lang for row in rows})
    grams = [np.flatnonzero(np.unpackbits(np.frombuffer(row.bits, np.uint8))) for row in rows]
    known = np.unique(np.concatenate([np.array([], np.int64), *grams[:landmarks]]))
    columns = np.zeros(1 << SLOT_BITS, np.int32)
    columns[known] = np.arange(1, len(known) + 1)
    model = LanguageModel(languages, columns, np.zeros((len(known) + 1, max(1, len(languages))), np.float32))
    if not languages:
        return model
    texts = model.presence(grams).astype(np.float64)
    chosen = texts[:landmarks]
    kernels = texts @ chosen.T
    wanted = np.where(np.array([row.lang for row in rows])[:, None] == np.array(languages), 1.0, -1.0)
    balance = 1 / np.array([sum(r.lang == row.lang for r in rows) for row in rows])[:, None]
    system = kernels.T @ (balance * kernels) + RIDGE * (chosen @ chosen.T) / len(chosen) + 1e-9 * np.eye(len(chosen))
    model.weights = (chosen.T @ np.linalg.solve(system, kernels.T @ (balance * wanted))).astype(np.float32)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and a score from 0 to 1.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when
    nothing was learned. Equal texts get equal answers; other columns are ignored.
    """

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if model.languages:
                names, sure = model.predict(batch.column("text").to_pylist())
            else:
                names, sure = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").cast(pa.int64()), "lang_pred": names, "score": pa.array(sure, pa.float64())}
            )

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

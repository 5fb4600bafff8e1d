"""Document quality from the text and from the site that it comes from.

A logistic classifier reads how a text is built (capitals, symbols, repeated words and so
on) and gives the chance that it is good. A hierarchical empirical Bayes model adds what
the site's other documents say: the good share of a path is shrunk toward that of its host,
and that toward the share over all documents. How strongly follows from how much sites
differ, so a site with few documents changes little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import put_back, set_apart, slices, utf8
from clickstar.sources.tables import read_table, written

#: Labelled documents to learn from.
LEARN_ROWS = 20_000
#: The columns that name a document's host and the path below it.
SITE = ("source", "lang")
EVIDENCE = "quality_evidence"
SMALLEST_CHANCE = 1e-4

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BLANK = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_CAPITAL & ~_SMALL & ~_DIGIT
_PROSE_MARK = np.isin(_BYTES, [ord(c) for c in ".,;:'\"?-()"])
_KINDS = np.stack([_CAPITAL, _SMALL, _DIGIT, _BLANK, _MARK & ~_PROSE_MARK, _PROSE_MARK], axis=1).astype(np.float64)


def text_features(text: bytes) -> list[float]:
    """Shares that tell prose from junk, each from 0 to 1, over the whole text."""
    capital, small, digit, blank, symbol, mark = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS
    words = text.split()
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    size, count = max(1, len(text)), max(1, len(words))
    return [
        capital / max(1, capital + small),
        digit / size,
        min(1, blank / count / 4),
        min(1, symbol / count),
        min(1, mark / count),
        repeated / count,
        len(set(words)) / count,
        min(1, len(text) / count / 20),
    ]


@dataclass
class QualityModel:
    """Weights of the text features; the last is the constant."""

    weights: np.ndarray

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """The chance of each text to be good."""
        features = np.array([[*text_features(text), 1.0] for text in texts]).reshape(-1, len(self.weights))
        return np.clip(1 / (1 + np.exp(-features @ self.weights)), SMALLEST_CHANCE, 1 - SMALLEST_CHANCE)


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> QualityModel:
    """Fit the text classifier on up to ``rows`` documents with a non-null ``quality`` of 0 or 1.

    They are those with the smallest hash of doc_id. Without labels every chance is one half.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features = [text_features(text) for text in utf8(batch)]
            yield pa.RecordBatch.from_pydict({"quality": batch.column("quality"), "features": features})

    # The sample's size is bounded by `rows`.
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    learned = chosen.mapInArrow(describe, "quality int, features array<double>").collect()
    features = np.array([[*row.features, 1.0] for row in learned]).reshape(len(learned), len(text_features(b"")) + 1)
    good = np.array([row.quality for row in learned], np.float64)
    weights = np.zeros(features.shape[1])
    for _ in range(30 if len(learned) else 0):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.05 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (good - chance) - 0.05 * weights)
    return QualityModel(weights)


def weigh_texts(documents: DataFrame, model: QualityModel, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of ``documents``, and in quality_evidence the chance that its text alone gives each of them."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chances = pa.array(model.chances(utf8(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, chances], [*kept, EVIDENCE])

    return documents.mapInArrow(weigh, documents.select(*kept).withColumn(EVIDENCE, F.lit(0.5)).schema)


def _strength(groups: DataFrame, share: str, parent: str) -> float:
    """How many documents' worth of weight a parent's share has, by the method of moments.

    Groups that differ no more than chance explains give a large weight, groups that truly
    differ a small one.
    """
    sampling = F.col("spread") / F.col("n")
    row = groups.where("n > 1").agg(
        F.avg((F.col(share) - F.col(parent)) ** 2 - sampling).alias("between"), F.avg(F.col(parent) * (1 - F.col(parent))).alias("most")
    ).first()
    if row is None or row.between is None:
        return 1e6
    return float(np.clip(row.most / max(row.between, 1e-9) - 1, 1, 1e6))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_shares(evidence: DataFrame, site: tuple[str, str] = SITE) -> DataFrame:
    """For each host and path the sums that its documents' scores need."""
    host, path = site
    named = evidence.select(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), EVIDENCE)
    paths = written(named.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(EVIDENCE).alias("good"), F.coalesce(F.var_samp(EVIDENCE), F.lit(0.0)).alias("spread")
    ), "quality-sites")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    total = 0.5 if total is None else total
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), (F.sum(F.col("spread") * F.col("n")) / F.sum("n")).alias("spread")
    ).withColumns({"share": F.col("good") / F.col("n"), "parent": F.lit(total)})
    host_weight = _strength(hosts, "share", "parent")
    hosts = hosts.select("host", ((F.col("good") + host_weight * total) / (F.col("n") + host_weight)).alias("host_share"))
    paths_of = paths.join(hosts, "host").withColumn("share", F.col("good") / F.col("n"))
    path_weight = _strength(paths_of, "share", "host_share")
    return paths_of.select("host", "path", "n", "good", "host_share", F.lit(path_weight).alias("weight"), F.lit(total).alias("total"))


def add_site_evidence(weighed: DataFrame, site: tuple[str, str] = SITE) -> DataFrame:
    """``weighed`` rows with site_share, quality_score and quality_kept, from their quality_evidence and site.

    site_share is the shrunken share of good documents on the document's path, without the
    document itself. quality_score combines it with the text's evidence; a document is kept
    from one half on. ``weighed`` is read twice, so it should be a written table.
    """
    host, path = site
    shares = site_shares(weighed, site)
    shares = shares.select(*[F.col(c).alias(f"site_{c}") for c in shares.columns])
    joined = weighed.join(
        shares, (F.coalesce(host, F.lit("")) == F.col("site_host")) & (F.coalesce(path, F.lit("")) == F.col("site_path")), "left"
    )
    own = F.col(EVIDENCE)
    others = (F.col("site_good") - own + F.col("site_weight") * F.col("site_host_share")) / (F.col("site_n") - 1 + F.col("site_weight"))
    share = F.greatest(F.lit(SMALLEST_CHANCE), F.least(F.lit(1 - SMALLEST_CHANCE), others))
    score = 1 / (1 + F.exp(_log_odds(F.col("site_total")) - _log_odds(own) - _log_odds(share)))
    scored = joined.select(*weighed.columns, share.alias("site_share"), score.alias("quality_score"))
    return scored.withColumn("quality_kept", F.col("quality_score") >= 0.5)


def score_quality(documents: DataFrame, model: QualityModel, site: tuple[str, str] = SITE) -> DataFrame:
    """``documents`` with all their columns and quality_evidence, site_share, quality_score and quality_kept.

    ``add_site_evidence`` says what they hold. A null text is judged as an empty one, and
    null hosts or paths form a site of their own. Repeated rows count as several documents.
    Columns that already have one of the four names are replaced.
    """
    used, added = list(dict.fromkeys(["text", *site])), [EVIDENCE, "site_share", "quality_score", "quality_kept"]
    weighed = written(weigh_texts(set_apart(documents, used), model, [*used, "others"]), "quality-evidence")
    kept = [name for name in documents.columns if name not in added]
    return add_site_evidence(weighed, site).select(*put_back(kept, used), *added)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    documents = read_table(spark, folder, "documents")
    model = learn_quality(documents, read_table(spark, folder, "labels"))
    weighed = written(weigh_texts(documents.select("doc_id", "text", *SITE), model, ["doc_id", *SITE]), "quality-evidence")
    return add_site_evidence(weighed).select(
        "doc_id", EVIDENCE, "site_share", F.col("quality_score").alias("score"), F.col("quality_kept").alias("kept")
    )

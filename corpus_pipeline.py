"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns what it keeps; the
last returns the pieces of the packed sequences. ``run`` writes every stage's result to the
shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import put_back, set_apart
from clickstar.llm.decontamination import without_contaminated
from clickstar.llm.packing import pack_documents
from clickstar.llm.quality import learn_quality, score_quality
from clickstar.llm.simhash import near_duplicate_groups
from clickstar.llm.substrings import remove_repeats
from clickstar.llm.tokens import default_tokenizer
from clickstar.sources.tables import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    used = ["doc_id", "text", "source", "lang"]
    return score_quality(set_apart(docs, used), model).where("quality_kept").select(*put_back(docs.columns, used))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred earlier; a document that was nothing else stays with an empty text."""
    used = ["doc_id", "text"]
    cut, was_cut = remove_repeats(set_apart(docs, used)), F.col("n_removed") > 0
    text = F.when(was_cut, F.col("kept_text")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        n_chars = F.when(was_cut, F.length("kept_text")).otherwise(F.col("others.n_chars"))
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    columns = zip(docs.columns, put_back(docs.columns, used))
    return cut.select(*(changed.get(name, column).alias(name) for name, column in columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training windows, next to similar documents."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

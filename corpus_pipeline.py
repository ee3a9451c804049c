"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns documents with the same columns; the last returns
where each document's tokens lie in the training sequences. Between stages the
documents are written to Parquet, so a lost executor repeats one stage at most.

All stages take null and empty texts, rows without a doc_id, repeated rows, an empty
table and further columns of any name. A null text is treated as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.llm import benchmarks, jobs, lines, quality_model, simhash
from advertlake.llm.words import stored
from advertlake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Empty texts are scored like others."""
    model = jobs.learned_model(docs, read_table(spark, folder, "labels"))
    return quality_model.accepted_documents(docs, model, jobs.QUALITY_THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; no document is dropped."""
    return lines.drop_shared_lines(docs, counts=False).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates. Empty texts are a group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; empty texts hold none."""
    return benchmarks.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token pieces and their places in training sequences. An empty text is its end mark alone."""
    return jobs.pack_table(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

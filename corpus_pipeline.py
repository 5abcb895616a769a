"""From raw documents to token ids for training, in five stages.

Each stage takes (session, documents, folder of the tables) and returns what it
keeps with the columns of ``documents``; the last one returns the encoding.
Between two stages the documents are written as Parquet to the session's shared
folder and read again, so that a lost executor never sets the work back by more
than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.llm import bpe, decontaminate, jobs, language_id, near_duplicates, secret_scan
from earlysignal.llm.components import stored

#: Pieces of text that an encoding worker remembers; the workers of the other stages share its machine's memory.
MEMORY_PIECES = 400_000


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; empty ones and those between two languages go."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs.filter(~jobs.is_held_out())))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by benchmark texts."""
    return decontaminate.drop_contaminated(docs, jobs.read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` brought up to date."""
    clean = secret_scan.remove_secrets(docs, secret_scan.fit_forest(secret_scan.example_findings(spark)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_texts(docs, bpe.read_vocabulary(jobs.VOCABULARY), with_ids=True, memory_pieces=MEMORY_PIECES)


STAGES = [
    ("language", keep_clear_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

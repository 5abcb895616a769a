"""Corpus jobs: each reads the tables of a folder and returns a report with one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.llm import bpe, byte_bpe, decontaminate, html_text, language_id, masked_lm, near_duplicates, quality, secret_scan, substring_dedup, suffix_dedup

#: Vocabulary files of the encoding jobs, in the folder that TOKENIZER_DIR names.
VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
#: Documents whose CRC-32 of the id leaves this remainder are held out from language training.
FOLDS, HELD_OUT = 4, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, the plain limits it breaks and the trees' verdict."""
    docs = read_table(spark, folder, "documents")
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return quality.quality_verdicts(docs, model)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that looks like a credential, and whether it is one."""
    return secret_scan.findings(read_table(spark, folder, "documents"), secret_scan.fit_forest(secret_scan.example_findings(spark)))


def bpe_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens and decoded text."""
    return bpe.encode_texts(read_table(spark, folder, "documents"), bpe.read_vocabulary(VOCABULARY))


def byte_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level tokens and decoded bytes."""
    return byte_bpe.encode_bytes(read_table(spark, folder, "documents"), bpe.read_vocabulary(BYTE_VOCABULARY))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and a digest of the items they come from."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long passages of earlier documents."""
    return substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document fit between their neighbours."""
    docs = read_table(spark, folder, "documents")
    return masked_lm.score_documents(docs, masked_lm.learn_masked_model(docs))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.learn_languages(docs.filter(~is_held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings that stand anywhere else too."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"))

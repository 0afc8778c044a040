"""Cleans a corpus of documents and turns it into tokens, one written table per stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the
one before it kept, and returns those that stay; all but the last return the
columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.llm import bpe, decontamination, language_id, line_dedup, simhash
from matcat.session import stored, work_path
from matcat.sources.tables import read_table


def _row_key() -> Column:
    """Tells documents apart also where ids are missing or repeated; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or without a letter.

    Where no document has a label there is nothing to compare with, so a letter is enough.
    """
    found = language_id.LanguageProfiles.fit(docs).predict(docs, language="_language", score="_score")
    return found.where((F.col("_language") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat or nearly repeat an earlier one; every document stays."""
    cut = line_dedup.deduplicate_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; of equal rows, one."""
    named = docs.select(F.struct(F.col("doc_id"), _row_key().alias("row")).alias("name"), "text")
    groups = simhash.near_duplicates(named, key="name")
    stay = groups.where(F.col("name") == F.col("component_id")).select(F.col("name.row").alias("_row")).distinct()
    return docs.withColumn("_row", _row_key()).join(stay.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.withColumn("_row", _row_key())
    found = decontamination.leaks(keyed, read_table(spark, tables_dir, "benchmark", "item_id", "text"), key="_row")
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids, by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.Tokenizer(spark, ranks).encode(docs).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("one_of_each_group", one_of_each_group),
    ("free_of_benchmarks", free_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder, each written and read again."""
    folder = work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs

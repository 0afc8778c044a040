"""Named corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.llm import bpe, collocations, context_tree, decontamination, embedding_graph, language_id, line_dedup, simhash, substring_dedup, warc
from matcat.session import work_path
from matcat.sources.tables import read_table

DOCUMENTS = "documents"


def _fold(parts: int) -> F.Column:
    """Which of ``parts`` folds a document is in, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    profiles = language_id.LanguageProfiles.fit(docs.where(~F.col("held_out")))
    return profiles.predict(docs.select("doc_id", "held_out", "text")).select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model and a baseline from four of five folds."""
    docs = read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text").withColumn("held_out", _fold(5) == 1)
    return context_tree.score_texts(docs, docs.where(~F.col("held_out")).select("text"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    The vocabulary is the 50k byte-level one in the folder TOKENIZER_DIR.
    """
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = tokenizer.encode(read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text")).select("doc_id", "token_ids")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return ids.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return the merged capture index.

    The table has no capture time; page ids rise with it, so they stand in as seconds.
    """
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html").withColumn("captured_at", F.timestamp_seconds("page_id"))
    folder = work_path(spark, "archives")
    warc.write_archives(pages, folder)
    history = warc.capture_history(warc.read_archives(spark, folder))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left of every document once strings of 200 bytes that occur twice are gone."""
    out = substring_dedup.remove_repeated_strings(read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text"))
    return out.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document once 20-word passages that occurred earlier are gone."""
    out = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text"))
    return out.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return line_dedup.deduplicate_lines(read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text")).select("doc_id", "n_lines", "n_removed_lines", "text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in each document, with the place and similarity of its best window."""
    return decontamination.leaks(read_table(spark, tables_dir, DOCUMENTS, "doc_id", "text"), read_table(spark, tables_dir, "benchmark", "item_id", "text"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language."""
    return collocations.collocations(read_table(spark, tables_dir, DOCUMENTS, "text", "lang"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies every embedding has under its label, and the group of copies it is in."""
    return embedding_graph.near_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))

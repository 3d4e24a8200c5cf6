"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.llm import (
    embedding_dedup,
    exact_dedup,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    quality_rules,
    token_records,
    tool_calls,
    word_bpe,
)
from flagwise.session import fresh_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def binary_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token records and return what reading them back gives."""
    out = fresh_dir(spark, "token-records")
    token_records.write_token_records(_documents(spark, tables_dir), out, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_records.token_record_digests(token_records.read_token_records(spark, out))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), 1024, end_id=2)


def word_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the word-level BPE vocabulary; digests of both directions."""
    encoded = word_bpe.encode_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))
    return word_bpe.encoding_digests(encoded)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of an earlier one, up to white space."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, at a similarity of 0.85."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir), percent=85)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of the same label are near copies of each other, at a cosine of 0.98."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier document has."""
    cleaned = passage_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the multi-line chunks that an earlier document or place already has."""
    return line_dedup.remove_repeated_chunks(_documents(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan_licenses(_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is fit for training."""
    return quality_rules.quality_verdicts(_documents(spark, tables_dir)).drop("clean_text")


def tool_call_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tool call of the help-desk chats with its result, its place in the order of calls, and what is wrong with it."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return tool_calls.link_chat_tools(read("tool_chats"), read("tool_specs"))

"""The operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_pairs import coded_documents
from tessera.llm.decontamination import leaked_items
from tessera.llm.exact_dedup import document_copies
from tessera.llm.ordinal import graded_documents
from tessera.llm.packing import packed_documents
from tessera.llm.sharding import document_shards
from tessera.llm.simhash import document_families
from tessera.llm.surrogates import protected_documents, surrogate_key
from tessera.llm.tables import read_documents
from tessera.llm.token_files import tokenized_documents
from tessera.llm.warc import archived_pages


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_shards(read_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_families(read_documents(spark, data_dir))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaked_items(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return protected_documents(read_documents(spark, data_dir), surrogate_key(spark))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_pages(read_documents(spark, data_dir, "pages"))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_copies(read_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return packed_documents(read_documents(spark, data_dir))


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded_documents(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized_documents(read_documents(spark, data_dir))


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return coded_documents(read_documents(spark, data_dir))

"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those that it keeps; the last
returns packed pieces. Every stage's result is written to shared storage and read again, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contaminated
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.ordinal import quality_grade, score, train
from tessera.llm.packing import packed_documents
from tessera.llm.simhash import near_duplicates
from tessera.llm.tables import keep_rows, read_documents
from tessera.session import stored

# The workers of the last stage have served all others before, so it keeps few words in memory.
CACHED_WORDS = 150_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are probably badly written or toxic."""
    labels = read_documents(spark, sf_dir, "labels")
    model = train(docs, labels.select("doc_id", quality_grade(F.col("quality"), F.col("toxic")).alias("grade")))
    return score(docs, model).filter(F.col("top_probability") >= 0.5).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all but one of the documents whose texts are equal without white space."""
    return keep_rows(docs, exact_duplicates(docs))


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all but one of each family of near-duplicates."""
    return keep_rows(docs, near_duplicates(docs, shingle=3, max_bits=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = contaminated(docs, read_documents(spark, sf_dir, "benchmark"))
    leaked = stored(found.select("text_key").distinct(), "leaked-texts")
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(leaked, text_key == leaked["text_key"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packed_documents(docs, cached_words=CACHED_WORDS)


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", keep_one_copy),
    ("near_duplicates", keep_one_version),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

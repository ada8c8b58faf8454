"""Jobs over a table of two long vectors side by side: ``vec_pairs (idx, x, y)``.

Positions come from the ``idx`` order over the whole table, computed in two levels (see
:mod:`tessera.operators.ordering`), so no job funnels the vector through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arith import pair_arithmetic
from tessera.operators import blocks
from tessera.operators.linalg import block_dot_products, dot_product
from tessera.operators.ordering import OrderBy, with_global_running_sum
from tessera.sources.tables import read_table

BY_IDX = OrderBy.of("idx")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vec_pairs").select("idx", "x", "y")


def split_vector(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Contiguous blocks of ``size`` rows in idx order: idx, seq, block, pos."""
    out = blocks.split_blocks(_pairs(spark, data_dir).select("idx"), BY_IDX, size=size)
    return out.select("idx", "seq", "block", "pos")


SPLIT_VECTOR_SQL = """
SELECT idx, seq, seq // 5 AS block, seq % 5 AS pos
FROM (SELECT idx, row_number() OVER (ORDER BY idx) - 1 AS seq FROM vec_pairs)
"""


def pad_vector(spark: SparkSession, data_dir: str, n_blocks: int = 8) -> DataFrame:
    """The vector numbered in idx order, padded with zero rows to ``ceil(n/P)*P`` rows."""
    out = blocks.pad_blocks(_pairs(spark, data_dir), BY_IDX, n_blocks, fill={"x": 0, "y": 0})
    return out.select("seq", "idx", "x", "y", "is_pad")


PAD_VECTOR_SQL = """
WITH s AS (SELECT count(*) AS n, (count(*) + 7) // 8 AS size FROM vec_pairs)
SELECT row_number() OVER (ORDER BY idx) - 1 AS seq, idx, x, y, false AS is_pad FROM vec_pairs
UNION ALL
SELECT g.seq, CAST(NULL AS BIGINT), 0, 0, true FROM s, range(s.n, s.size * 8) AS g(seq)
"""


def merge_vector(spark: SparkSession, data_dir: str, n_blocks: int = 8) -> DataFrame:
    """Split and padded blocks put back together: seq, idx, x, y with the padding dropped."""
    pairs = _pairs(spark, data_dir)
    n = pairs.count()
    size = blocks.block_size(n, n_blocks)
    padded = blocks.pad_blocks(pairs, BY_IDX, n_blocks, fill={"x": 0, "y": 0})
    tagged = blocks.tag_blocks(padded, size).drop("seq")
    return blocks.merge_blocks(tagged, size, n).select("seq", "idx", "x", "y")


MERGE_VECTOR_SQL = """
SELECT row_number() OVER (ORDER BY idx) - 1 AS seq, idx, x, y FROM vec_pairs
"""


def map_vector_blocks(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Each element plus 100 times its block number: idx, block, v."""
    split = blocks.split_blocks(_pairs(spark, data_dir).select("idx", "x"), BY_IDX, size=size)
    mapped = blocks.map_blocks(split.withColumnRenamed("x", "v"), lambda v, b: v + F.lit(100) * b)
    return mapped.select("idx", "block", F.col("v").cast("long").alias("v"))


MAP_VECTOR_BLOCKS_SQL = """
SELECT idx, seq // 5 AS block, x + 100 * (seq // 5) AS v
FROM (SELECT idx, x, row_number() OVER (ORDER BY idx) - 1 AS seq FROM vec_pairs)
"""


def vector_with_params(spark: SparkSession, data_dir: str, a: int = 3, b: int = 7) -> DataFrame:
    """Every row with the parameter record (a, b) attached."""
    return blocks.attach_params(_pairs(spark, data_dir), {"a": int(a), "b": int(b)}).select(
        "idx", "x", "y", F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")
    )


VECTOR_WITH_PARAMS_SQL = "SELECT idx, x, y, CAST(3 AS BIGINT) AS a, CAST(7 AS BIGINT) AS b FROM vec_pairs"


def vector_pair_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """add, minus, mult and truncating div of each (x, y)."""
    return pair_arithmetic(_pairs(spark, data_dir)).select("idx", "add", "minus", "mult", "div")


VECTOR_PAIR_ARITHMETIC_SQL = """
SELECT idx, x + y AS add, x - y AS minus, x * y AS mult,
       CASE WHEN y <> 0 THEN CAST(trunc(x / y) AS BIGINT) END AS div
FROM vec_pairs
"""


def vector_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive running total of x in idx order over the whole table (nulls add 0)."""
    out = with_global_running_sum(_pairs(spark, data_dir).select("idx", "x"), BY_IDX, "x", name="running")
    return out.select("idx", "x", "running")


VECTOR_RUNNING_TOTAL_SQL = """
SELECT idx, x, CAST(sum(coalesce(x, 0)) OVER (ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM vec_pairs
"""


def vector_dot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact dot product of x and y: n_terms, dot."""
    return dot_product(_pairs(spark, data_dir))


VECTOR_DOT_PRODUCT_SQL = """
SELECT count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_terms,
       CAST(coalesce(sum(CAST(x AS HUGEINT) * CAST(y AS HUGEINT)), 0) AS DECIMAL(38,0)) AS dot
FROM vec_pairs
"""


def vector_block_dot_products(spark: SparkSession, data_dir: str, n_blocks: int = 4) -> DataFrame:
    """Each contiguous block's share of the dot product: block, n_terms, dot."""
    return block_dot_products(_pairs(spark, data_dir), BY_IDX, n_blocks)


VECTOR_BLOCK_DOT_PRODUCTS_SQL = """
WITH s AS (SELECT (count(*) + 3) // 4 AS size FROM vec_pairs),
     r AS (SELECT x, y, row_number() OVER (ORDER BY idx) - 1 AS seq FROM vec_pairs)
SELECT r.seq // s.size AS block,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_terms,
       CAST(coalesce(sum(CAST(x AS HUGEINT) * CAST(y AS HUGEINT)), 0) AS DECIMAL(38,0)) AS dot
FROM r, s GROUP BY 1
"""

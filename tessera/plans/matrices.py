"""Jobs over matrices stored as cells: a tall ``mat_left`` and a small weight matrix ``mat_right``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linalg
from tessera.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select("i", "j", "v")


def project_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mat_left x mat_right`` with each result row as a dense array: i, row."""
    return linalg.matmul_rows(_cells(spark, data_dir, "mat_left"), _cells(spark, data_dir, "mat_right"))


_PRODUCT = """
c AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM mat_left a JOIN mat_right b ON a.j = b.i GROUP BY a.i, b.j)
"""

PROJECT_MATRIX_ROWS_SQL = f"""
WITH {_PRODUCT},
w AS (SELECT max(j) + 1 AS w FROM mat_right),
g AS (SELECT r.i, cc.j FROM (SELECT DISTINCT i FROM mat_left) r, w, range(w.w) AS cc(j))
SELECT g.i, list(coalesce(c.v, 0.0) ORDER BY g.j) AS row
FROM g LEFT JOIN c ON c.i = g.i AND c.j = g.j GROUP BY g.i
"""


def multiply_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mat_left x mat_right`` in cell form, zero results included: i, j, v."""
    return linalg.matmul_cells(_cells(spark, data_dir, "mat_left"), _cells(spark, data_dir, "mat_right"))


MULTIPLY_MATRIX_CELLS_SQL = f"""
WITH {_PRODUCT},
g AS (SELECT r.i, cc.j FROM (SELECT DISTINCT i FROM mat_left) r, (SELECT DISTINCT j FROM mat_right) cc)
SELECT g.i, g.j, coalesce(c.v, 0.0) AS v FROM g LEFT JOIN c ON c.i = g.i AND c.j = g.j
"""


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column inner products of ``mat_left`` (its transpose times itself): a, b, v."""
    return linalg.gram_matrix(_cells(spark, data_dir, "mat_left"))


MATRIX_GRAM_SQL = """
WITH cols AS (SELECT DISTINCT j FROM mat_left),
p AS (SELECT x.j AS a, y.j AS b, sum(x.v * y.v) AS v FROM mat_left x JOIN mat_left y ON x.i = y.i GROUP BY 1, 2)
SELECT c1.j AS a, c2.j AS b, coalesce(p.v, 0.0) AS v
FROM cols c1 CROSS JOIN cols c2 LEFT JOIN p ON p.a = c1.j AND p.b = c2.j
"""


def matrix_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The singular directions of ``mat_left``, to learn how few numbers a row would describe it: rank, j, weight, strength, share."""
    return linalg.singular_directions(_cells(spark, data_dir, "mat_left"))


def transposed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mat_left`` transposed, in cell form: i, j, v."""
    return linalg.transpose_cells(_cells(spark, data_dir, "mat_left"))


TRANSPOSED_MATRIX_SQL = "SELECT j AS i, i AS j, v FROM mat_left"


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mat_left`` in row form: i, n_cells, row (dense, 0.0 where a cell is missing)."""
    return linalg.cells_to_rows(_cells(spark, data_dir, "mat_left"))


MATRIX_ROWS_SQL = """
WITH w AS (SELECT max(j) + 1 AS w FROM mat_left),
r AS (SELECT i, count(*) AS n_cells FROM mat_left GROUP BY i),
g AS (SELECT r.i, r.n_cells, c.j FROM r, w, range(w.w) AS c(j))
SELECT g.i, g.n_cells, list(coalesce(m.v, 0.0) ORDER BY g.j) AS row
FROM g LEFT JOIN mat_left m ON m.i = g.i AND m.j = g.j GROUP BY g.i, g.n_cells
"""


def matrix_self_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product by join-and-sum against the broadcast dense product, cell by cell: n_cells, n_diff, equal.

    The two plans share no code path past the scan, so agreement checks both.
    """
    a, b = _cells(spark, data_dir, "mat_left"), _cells(spark, data_dir, "mat_right")
    return linalg.compare_matrices(linalg.matmul_cells(a, b, dense=False), linalg.matmul_cells(a, b))


MATRIX_SELF_CHECK_SQL = """
SELECT (SELECT count(DISTINCT i) FROM mat_left) * (SELECT count(DISTINCT j) FROM mat_right) AS n_cells,
       CAST(0 AS BIGINT) AS n_diff, true AS equal
"""


def embedding_projection(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Every embedding projected through a generated integer weight matrix, in cell form: i, j, v.

    Values are scaled to integers, ``floor(x * 1000)``; the weights are
    ``W[k][c] = (k*(c+1) + c) mod 11 - 5``. Integers keep the sums independent of order.
    A repeated embedding row is projected once for each time it occurs.
    """
    emb = read_table(spark, data_dir, "embeddings")
    depth = emb.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    weights = linalg.generate_matrix(spark, max(depth, 0), width, lambda k, c: (k * (c + 1) + c) % 11 - 5)
    scaled = emb.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1000)).alias("scaled"))
    return linalg.project_arrays(scaled, "vec_id", "scaled", weights)


EMBEDDING_PROJECTION_SQL = """
WITH e AS (SELECT *, row_number() OVER () AS n FROM embeddings),
a AS (SELECT n, vec_id AS i, generate_subscripts(embedding, 1) - 1 AS j,
             floor(CAST(unnest(embedding) AS DOUBLE) * 1000) AS v FROM e),
w AS (SELECT k.i, c.j, CAST(((k.i * (c.j + 1) + c.j) % 11) - 5 AS DOUBLE) AS v
      FROM range((SELECT max(len(embedding)) FROM embeddings)) k(i), range(8) c(j))
SELECT a.i, w.j, sum(a.v * w.v) AS v FROM a JOIN w ON a.j = w.i GROUP BY a.n, a.i, w.j
"""

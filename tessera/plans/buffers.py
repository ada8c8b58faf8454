"""Jobs over per-contributor buffers of collective runs: ``rank_buffers (run_id, rank, buf)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import collectives
from tessera.sources.tables import read_table


def _buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rank_buffers").select("run_id", "rank", "buf")


_EXPLODED = """
e AS (SELECT run_id, rank, generate_subscripts(buf, 1) - 1 AS pos, unnest(buf) AS v
      FROM rank_buffers WHERE buf IS NOT NULL)
"""


def run_vector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of each run's buffers: run_id, n_ranks, total."""
    return collectives.sum_vectors(_buffers(spark, data_dir))


RUN_VECTOR_SUMS_SQL = f"""
WITH {_EXPLODED},
p AS (SELECT run_id, pos, CAST(sum(v) AS BIGINT) AS t FROM e GROUP BY run_id, pos),
a AS (SELECT run_id, list(t ORDER BY pos) AS total FROM p GROUP BY run_id),
c AS (SELECT run_id, count(buf) AS n_ranks FROM rank_buffers GROUP BY run_id)
SELECT c.run_id, c.n_ranks, CASE WHEN c.n_ranks > 0 THEN coalesce(a.total, CAST([] AS BIGINT[])) END AS total
FROM c LEFT JOIN a USING (run_id)
"""


def buffers_with_run_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rank's row with its run's element-wise total attached: run_id, rank, buf, total."""
    return collectives.attach_vector_sum(_buffers(spark, data_dir)).select("run_id", "rank", "buf", "total")


BUFFERS_WITH_RUN_SUM_SQL = f"""
WITH {_EXPLODED},
p AS (SELECT run_id, pos, CAST(sum(v) AS BIGINT) AS t FROM e GROUP BY run_id, pos),
a AS (SELECT run_id, list(t ORDER BY pos) AS total FROM p GROUP BY run_id),
c AS (SELECT run_id, count(buf) AS n_ranks FROM rank_buffers GROUP BY run_id),
s AS (SELECT c.run_id, CASE WHEN c.n_ranks > 0 THEN coalesce(a.total, CAST([] AS BIGINT[])) END AS total
      FROM c LEFT JOIN a USING (run_id))
SELECT b.run_id, b.rank, b.buf, s.total FROM rank_buffers b JOIN s USING (run_id)
"""


def run_position_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column sums of each run's buffers, one row per position: run_id, pos, n_values, total."""
    return collectives.sum_by_position(_buffers(spark, data_dir))


RUN_POSITION_SUMS_SQL = f"""
WITH {_EXPLODED}
SELECT run_id, CAST(pos AS INTEGER) AS pos, count(v) AS n_values, CAST(sum(v) AS BIGINT) AS total
FROM e GROUP BY run_id, pos
"""


def _first_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _buffers(spark, data_dir).withColumn("first", F.get(F.col("buf"), 0))


def run_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rank's first buffer element gathered in rank order: run_id, ranks, values."""
    return collectives.collect_ordered(_first_elements(spark, data_dir), "first")


RUN_FIRST_VALUES_SQL = """
SELECT run_id, list(rank ORDER BY rank) AS ranks, list(buf[1] ORDER BY rank) AS values
FROM rank_buffers GROUP BY run_id
"""


def buffers_with_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rank's row with the run's gathered first values: run_id, rank, values."""
    return collectives.attach_collected(_first_elements(spark, data_dir), "first").select("run_id", "rank", "values")


BUFFERS_WITH_RUN_VALUES_SQL = """
WITH g AS (SELECT run_id, list(buf[1] ORDER BY rank) AS values FROM rank_buffers GROUP BY run_id)
SELECT b.run_id, b.rank, g.values FROM rank_buffers b JOIN g USING (run_id)
"""


def transposed_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-to-all exchange: run_id, pos, ranks, values (element pos of each rank's buffer)."""
    return collectives.transpose_buffers(_buffers(spark, data_dir))


TRANSPOSED_BUFFERS_SQL = f"""
WITH {_EXPLODED},
l AS (SELECT run_id, max(len(buf)) AS n FROM rank_buffers GROUP BY run_id),
p AS (SELECT l.run_id, g.pos FROM l, range(l.n) AS g(pos) WHERE l.n IS NOT NULL)
SELECT p.run_id, CAST(p.pos AS INTEGER) AS pos, list(r.rank ORDER BY r.rank) AS ranks,
       list(e.v ORDER BY r.rank) AS values
FROM p JOIN rank_buffers r ON r.run_id = p.run_id
LEFT JOIN e ON e.run_id = p.run_id AND e.rank = r.rank AND e.pos = p.pos
GROUP BY p.run_id, p.pos
"""


def buffer_prefix_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive running element-wise sum over ranks within each run: run_id, rank, running."""
    return collectives.prefix_sum_arrays(_buffers(spark, data_dir))


BUFFER_PREFIX_SUMS_SQL = f"""
WITH {_EXPLODED},
l AS (SELECT run_id, rank, max(len(buf)) OVER (PARTITION BY run_id ORDER BY rank
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM rank_buffers),
q AS (SELECT l.run_id, l.rank, g.pos FROM l, range(l.n) AS g(pos) WHERE l.n IS NOT NULL),
s AS (SELECT q.run_id, q.rank, q.pos, CAST(sum(e.v) AS BIGINT) AS s
      FROM q LEFT JOIN e ON e.run_id = q.run_id AND e.pos = q.pos AND e.rank <= q.rank
      GROUP BY q.run_id, q.rank, q.pos),
a AS (SELECT run_id, rank, list(s ORDER BY pos) AS running FROM s GROUP BY run_id, rank)
SELECT l.run_id, l.rank, CASE WHEN l.n IS NOT NULL THEN coalesce(a.running, CAST([] AS BIGINT[])) END AS running
FROM l LEFT JOIN a USING (run_id, rank)
"""

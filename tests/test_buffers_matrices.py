import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import collectives, linalg
from tessera.plans import buffers, matrices
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (buffers.run_vector_sums, buffers.RUN_VECTOR_SUMS_SQL),
    (buffers.buffers_with_run_sum, buffers.BUFFERS_WITH_RUN_SUM_SQL),
    (buffers.run_position_sums, buffers.RUN_POSITION_SUMS_SQL),
    (buffers.run_first_values, buffers.RUN_FIRST_VALUES_SQL),
    (buffers.buffers_with_run_values, buffers.BUFFERS_WITH_RUN_VALUES_SQL),
    (buffers.transposed_buffers, buffers.TRANSPOSED_BUFFERS_SQL),
    (buffers.buffer_prefix_sums, buffers.BUFFER_PREFIX_SUMS_SQL),
    (matrices.project_matrix_rows, matrices.PROJECT_MATRIX_ROWS_SQL),
    (matrices.multiply_matrix_cells, matrices.MULTIPLY_MATRIX_CELLS_SQL),
    (matrices.matrix_gram, matrices.MATRIX_GRAM_SQL),
    (matrices.transposed_matrix, matrices.TRANSPOSED_MATRIX_SQL),
    (matrices.matrix_rows, matrices.MATRIX_ROWS_SQL),
    (matrices.matrix_self_check, matrices.MATRIX_SELF_CHECK_SQL),
    (matrices.embedding_projection, matrices.EMBEDDING_PROJECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf, odd, job, sql):
    for d in (sf, odd):
        assert_matches_sql(job(spark, d), d, sql)


def _buffers(spark, rows):
    return spark.createDataFrame(rows, "run_id long, rank int, buf array<long>")


def test_collectives_golden(spark):
    four = _buffers(spark, [(1, r, [0, 1, 2, 3]) for r in range(4)])
    assert rows_of(collectives.sum_vectors(four)) == [(1, 4, [0, 4, 8, 12])]
    scatter = _buffers(spark, [(1, r, [10 * r + j for j in range(4)]) for r in range(4)])
    got = sorted(rows_of(collectives.sum_by_position(scatter).select("pos", "total")))
    assert got == [(0, 60), (1, 64), (2, 68), (3, 72)]
    got = sorted(rows_of(collectives.transpose_buffers(scatter).select("pos", "values")))
    assert got == [(r, [r, 10 + r, 20 + r, 30 + r]) for r in range(4)]
    singles = _buffers(spark, [(1, r, [r]) for r in range(4)])
    got = sorted(rows_of(collectives.prefix_sum_arrays(singles).select("rank", "running")))
    assert got == [(0, [0]), (1, [1]), (2, [3]), (3, [6])]
    gathered = collectives.collect_ordered(singles.withColumn("f", F.col("buf")[0]), "f")
    assert rows_of(gathered.select("ranks", "values")) == [([0, 1, 2, 3], [0, 1, 2, 3])]


def test_collectives_odd_buffers(spark):
    rows = [(1, 0, None), (1, 1, []), (1, 2, [5, 6]), (1, 3, [1]), (2, 0, None), (3, 0, [])]
    df = _buffers(spark, rows)
    sums = dict((r[0], (r[1], r[2])) for r in rows_of(collectives.sum_vectors(df)))
    assert sums == {1: (3, [6, 6]), 2: (0, None), 3: (1, [])}
    running = {(r[0], r[1]): r[2] for r in rows_of(collectives.prefix_sum_arrays(df))}
    assert running == {(1, 0): None, (1, 1): [], (1, 2): [5, 6], (1, 3): [6, 6], (2, 0): None, (3, 0): []}


def _to_cells(m):
    return [(i, j, float(m[i][j])) for i in range(len(m)) for j in range(len(m[0]))]


def test_matmul_golden_and_against_numpy(spark):
    a = spark.createDataFrame(_to_cells([[1, 2, 3], [4, 5, 6]]), "i long, j long, v double")
    b = spark.createDataFrame(_to_cells([[7, 8], [9, 10], [11, 12]]), "i long, j long, v double")
    assert sorted(rows_of(linalg.matmul_rows(a, b))) == [(0, [58.0, 64.0]), (1, [139.0, 154.0])]
    n = 3
    a3 = linalg.generate_matrix(spark, n, n, lambda i, j: i + j)
    b3 = linalg.generate_matrix(spark, n, n, lambda i, j: i * j)
    assert sorted(rows_of(linalg.matmul_rows(a3, b3))) == [(0, [0, 5, 10]), (1, [0, 8, 16]), (2, [0, 11, 22])]
    rng = np.random.default_rng(7)
    x = rng.integers(-8, 8, size=(37, 11)).astype(float)
    y = rng.integers(-3, 4, size=(11, 5)).astype(float)
    cells_x = [(i, j, float(x[i, j])) for i in range(37) for j in range(11) if (i + j) % 7]
    xa = spark.createDataFrame(cells_x, "i long, j long, v double")
    yb = spark.createDataFrame(_to_cells(y.tolist()), "i long, j long, v double")
    dense = np.zeros_like(x)
    for i, j, v in cells_x:
        dense[i, j] = v
    want = dense @ y
    got = {(r[0], r[1]): r[2] for r in rows_of(linalg.matmul_cells(xa, yb))}
    assert got == {(i, j): want[i, j] for i in range(37) for j in range(5)}
    gram = {(r[0], r[1]): r[2] for r in rows_of(linalg.gram_matrix(xa))}
    g = dense.T @ dense
    assert gram == {(a_, b_): g[a_, b_] for a_ in range(11) for b_ in range(11)}


def test_matmul_fallback_matches_dense_path(spark, monkeypatch):
    a = linalg.generate_matrix(spark, 6, 4, lambda i, j: i * 4 + j)
    b = linalg.generate_matrix(spark, 4, 3, lambda i, j: i - j).filter("NOT (i = 1 AND j = 2)")
    dense = sorted(rows_of(linalg.matmul_cells(a, b)))
    monkeypatch.setattr(linalg, "MAX_DENSE_CELLS", 1)
    assert sorted(rows_of(linalg.matmul_cells(a, b))) == dense


def test_benchmark_product_closed_form(spark):
    n = 10
    a = linalg.generate_matrix(spark, n, n, lambda i, j: i + j)
    b = linalg.generate_matrix(spark, n, n, lambda i, j: i * j)
    c = linalg.matmul_cells(a, b)
    row = c.agg(F.max("v"), F.sum("v")).first()
    assert (row[0], row[1]) == (6210.0, 219375.0)


def test_compare_and_transpose(spark):
    a = linalg.generate_matrix(spark, 3, 4, lambda i, j: i * 10 + j)
    assert rows_of(linalg.compare_matrices(a, a))[0][1:] == (0, True)
    changed = a.withColumn("v", F.when((F.col("i") == 1) & (F.col("j") == 1), 99.0).otherwise(F.col("v")))
    assert rows_of(linalg.compare_matrices(a, changed))[0][1:] == (1, False)
    assert rows_of(linalg.compare_matrices(a, a.filter("NOT (i = 0 AND j = 0)")))[0][1:] == (1, False)
    nan = a.withColumn("v", F.when(F.col("i") == 2, F.lit(float("nan"))).otherwise(F.col("v")))
    assert rows_of(linalg.compare_matrices(nan, nan))[0][2] is False
    twice = linalg.transpose_cells(linalg.transpose_cells(a))
    assert sorted(rows_of(twice)) == sorted(rows_of(a))


def test_embedding_projection_known_cell(spark, sf):
    got = {(r[0], r[1]): r[2] for r in matrices.embedding_projection(spark, sf).collect()}
    assert len(got) == 4000 and got[(0, 0)] == 572.0


def test_far_indices_and_empty_matrices(spark):
    cells = "i long, j long, v double"
    a = spark.createDataFrame([(0, 0, 2.0), (3, 3_000_000, 5.0)], cells)
    far = spark.createDataFrame([(0, 0, 7.0), (3_000_000, 2_999_999, 3.0)], cells)
    want = [(0, 0, 14.0), (0, 2_999_999, 0.0), (3, 0, 0.0), (3, 2_999_999, 15.0)]
    assert sorted(rows_of(linalg.matmul_cells(a, far))) == want
    assert sorted(rows_of(linalg.gram_matrix(a))) == [
        (0, 0, 4.0), (0, 3_000_000, 0.0), (3_000_000, 0, 0.0), (3_000_000, 3_000_000, 25.0)
    ]
    none = spark.createDataFrame([], cells)
    for product in (linalg.matmul_rows, linalg.matmul_cells):
        assert rows_of(product(a, none)) == rows_of(product(none, far)) == rows_of(product(none, none)) == []
    assert rows_of(linalg.gram_matrix(none)) == rows_of(linalg.cells_to_rows(none)) == []


def test_infinite_weight_does_not_meet_missing_cells(spark):
    cells = "i long, j long, v double"
    a = spark.createDataFrame([(0, 0, 1.0), (1, 1, 1.0)], cells)
    b = spark.createDataFrame([(0, 0, float("inf")), (1, 0, 2.0)], cells)
    assert sorted(rows_of(linalg.matmul_cells(a, b))) == [(0, 0, float("inf")), (1, 0, 2.0)]


def test_array_projection_needs_no_shuffle(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, []), (5, [None, 1.0])]
    df = spark.createDataFrame(rows, "id long, x array<double>")
    b = spark.createDataFrame([(0, 0, 10.0), (1, 0, 1.0)], "i long, j long, v double")
    got = linalg.project_arrays(df, "id", "x", b)
    assert sorted(rows_of(got)) == [(1, 0, 12.0), (1, 0, 12.0), (2, 0, 30.0), (5, 0, 1.0)]
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_infinite_values_meet_only_present_cells_in_every_plan(spark):
    inf = float("inf")
    a = spark.createDataFrame([(0, 0, inf), (0, 1, 2.0), (1, 1, 3.0)], "i long, j long, v double")
    b = spark.createDataFrame([(0, 0, 1.0), (1, 1, 5.0)], "i long, j long, v double")
    cells = {(0, 0): inf, (0, 1): 10.0, (1, 0): 0.0, (1, 1): 15.0}
    for dense in (True, False):
        assert {(r.i, r.j): r.v for r in linalg.matmul_cells(a, b, dense).collect()} == cells
    assert {r.i: r.row for r in linalg.matmul_rows(a, b).collect()} == {0: [inf, 10.0], 1: [0.0, 15.0]}
    arrays = spark.createDataFrame([(0, [inf, 2.0])], "i long, x array<double>")
    assert {r.j: r.v for r in linalg.project_arrays(arrays, "i", "x", b).collect()} == {0: inf, 1: 10.0}
    gram = spark.createDataFrame([(0, 0, inf), (1, 0, 1.0), (1, 1, 3.0)], "i long, j long, v double")
    assert {(r.a, r.b): r.v for r in linalg.gram_matrix(gram).collect()} == {(0, 0): inf, (0, 1): 3.0, (1, 0): 3.0, (1, 1): 9.0}


@pytest.mark.parametrize("shape", [(300, 500, 1), (3, 1, 700), (260, 140, 150)])
def test_tiles_of_tall_wide_and_large_matrices(spark, shape):
    rows, inner, cols = shape
    rng = np.random.default_rng(5)
    x, y = rng.integers(-9, 9, (rows, inner)).astype(float), rng.integers(-9, 9, (inner, cols)).astype(float)

    def cells(m):
        i, j = np.nonzero(m)
        return spark.createDataFrame(pd.DataFrame({"i": i, "j": j, "v": m[i, j]}))

    got = linalg.matmul_cells(cells(x), cells(y), dense=False).toPandas()
    out = np.full((rows, cols), np.nan)
    out[got.i, got.j] = got.v
    held = np.ix_(x.any(axis=1), y.any(axis=0))
    assert len(got) == out[held].size and (out[held] == (x @ y)[held]).all()


def _check_directions(cells, rows):
    """``rows`` must be the singular directions of ``cells``, within rounding."""
    columns = sorted({j for _, j, _ in cells})
    names = sorted({i for i, _, _ in cells})
    a = np.zeros((len(names), len(columns)))
    for i, j, v in cells:
        a[names.index(i), columns.index(j)] = v
    expected = np.linalg.svd(a, compute_uv=False)
    expected = expected[expected > 1e-4 * expected[0]]
    found = np.array([r["weight"] for r in sorted(rows, key=lambda r: (r["rank"], r["j"]))]).reshape(-1, len(columns))
    strengths = np.array([r["strength"] for r in sorted(rows, key=lambda r: (r["rank"], r["j"]))]).reshape(found.shape)[:, 0]
    assert [r["j"] for r in sorted(rows, key=lambda r: (r["rank"], r["j"]))] == columns * len(expected)
    assert np.allclose(strengths, expected, rtol=1e-7, atol=1e-8 * expected[0])
    assert np.abs(found @ found.T - np.eye(len(found))).max() < 1e-9
    assert np.abs(a.T @ a @ found.T - found.T * strengths**2).max() < 1e-9 * strengths[0] ** 2
    assert abs(sum(r["share"] for r in rows if r["j"] == columns[0]) - 1) < 1e-6


def test_singular_directions(spark, sf, odd):
    for d in (sf, odd):
        _check_directions(rows_of(spark.read.parquet(f"{d}/mat_left.parquet").select("i", "j", "v")), matrices.matrix_directions(spark, d).collect())


def test_singular_directions_of_odd_matrices(spark):
    def directions(cells):
        return linalg.singular_directions(spark.createDataFrame(cells, "i long, j long, v double")).collect()

    rng = np.random.default_rng(3)
    low = rng.normal(size=(40, 2)) @ rng.normal(size=(2, 6))
    cells = [(i, 3 * j + 1, float(low[i, j])) for i in range(40) for j in range(6)]
    assert {r["rank"] for r in directions(cells)} == {1, 2}
    _check_directions(cells, directions(cells))
    _check_directions([(0, 5, 2.0), (1, 9, 2.0)], directions([(0, 5, 2.0), (1, 9, 2.0)]))
    assert [tuple(r) for r in directions([(0, 7, -3.0)])] == [(1, 7, 1.0, 3.0, 1.0)]
    assert directions([(0, 1, 0.0), (2, 3, 0.0)]) == [] and directions([]) == []
    with pytest.raises(ValueError):
        directions([(0, 0, float("inf"))])

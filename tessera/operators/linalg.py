"""Matrices and vectors as DataFrames.

Cell form is ``(i long, j long, v double)``; a missing cell is 0. Row form is
``(i long, row array<double>)``. Vectors are columns of a table keyed by a position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.blocks import block_size
from tessera.operators.ordering import with_global_index


# Largest right-hand side (rows x columns) shipped to every executor as a dense array, and largest dense
# block a task holds; larger matrices are multiplied in tiles. 4M doubles are 32 MB.
MAX_DENSE_CELLS = 4_000_000
# Rows and columns of a tile in the product of two large matrices: at most 400 kB of cells.
TILE = 128


def generate_matrix(spark: SparkSession, rows: int, cols: int, f: Callable[[Column, Column], Column]) -> DataFrame:
    """Cells ``(i, j, f(i, j))`` of a ``rows`` x ``cols`` matrix, generated in parallel from ``range``."""
    base = spark.range(rows * cols)
    i, j = F.floor(F.col("id") / F.lit(cols)).cast("long"), (F.col("id") % F.lit(cols)).cast("long")
    return base.select(i.alias("i"), j.alias("j")).withColumn("v", f(F.col("i"), F.col("j")).cast("double"))


def transpose_cells(m: DataFrame) -> DataFrame:
    """Element (i, j) becomes element (j, i): a projection, no shuffle."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("v"))


def sparse_rows(m: DataFrame) -> DataFrame:
    """Each row's cells gathered once: ``(i, cells array<struct<j, v>>)``, bounded by the row width."""
    return m.groupBy("i").agg(F.collect_list(F.struct(F.col("j").cast("long").alias("j"), F.col("v").cast("double").alias("v"))).alias("cells"))


def densify(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's sparse rows scattered into one dense ``(rows, width)`` block.

    Cells outside columns 0 .. width - 1 are left out; a row with no such cell stays all zeros.
    """
    cells = batch.column("cells")
    flat = cells.flatten()
    j = flat.field("j").to_numpy(zero_copy_only=False)
    v = flat.field("v").to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(cells.offsets.to_numpy()))
    keep = (j >= 0) & (j < width)
    x = np.zeros((batch.num_rows, width), dtype=np.float64)
    np.add.at(x, (rows[keep], j[keep]), v[keep])
    return x


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose dense form, ``width`` columns wide, stays within ``MAX_DENSE_CELLS``."""
    step = max(1, MAX_DENSE_CELLS // max(1, width))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def _extent(m: DataFrame) -> tuple[int, int]:
    """``(1 + largest i, 1 + largest j)``; zeros for an empty matrix."""
    return tuple(int(top) + 1 for top in m.agg(*[F.coalesce(F.max(c), F.lit(-1)) for c in ("i", "j")]).first())


def _rows_batches(width: int):
    def run(batches):
        for batch in _blocks(batches, width):
            x = densify(batch, width)
            offsets = pa.array(np.arange(0, x.size + 1, width, dtype=np.int32))
            counts = pa.array(np.diff(batch.column("cells").offsets.to_numpy()).astype(np.int64))
            rows = pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("i"), counts, rows], names=["i", "n_cells", "row"])

    return run


def cells_to_rows(m: DataFrame, width: int | None = None) -> DataFrame:
    """Row form: one dense array per row of length ``width`` (default 1 + largest j), 0.0 where absent.

    Each row's cells are gathered once (bounded by the row width) and scattered into place per
    Arrow batch. SQL's map lookup scans its keys, which would make this quadratic in the width.
    """
    if width is None:
        width = _extent(m)[1]
    schema = T.StructType(
        [T.StructField("i", T.LongType()), T.StructField("n_cells", T.LongType()),
         T.StructField("row", T.ArrayType(T.DoubleType()))]
    )
    return sparse_rows(m).mapInArrow(_rows_batches(width), schema)


def collect_dense(m: DataFrame, max_cells: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """``(matrix, present, columns)`` of a small cell-form matrix: dense from (0, 0) on, its cells, and columns with cells.

    None if rows x columns exceed ``max_cells`` (``MAX_DENSE_CELLS``), which is checked before any
    cell is fetched, or if a value is not finite: a missing cell times infinity would become NaN.
    """
    limit = max_cells or MAX_DENSE_CELLS
    rows, width = _extent(m)
    if rows * width > limit or m.count() > limit:
        return None
    cells = m.select("i", "j", "v").toArrow()
    i, j, v = (cells.column(c).to_numpy() for c in ("i", "j", "v"))
    if not np.isfinite(v).all():
        return None
    out = np.zeros((rows, width), dtype=np.float64)
    np.add.at(out, (i, j), v)
    present = np.zeros(out.shape, dtype=bool)
    present[i, j] = True
    return out, present, np.unique(j)


def _times(x: np.ndarray, b: np.ndarray, present: np.ndarray) -> np.ndarray:
    """``x @ b``, in which values of ``x`` that are not finite meet only the ``present`` cells of ``b``."""
    odd = np.argwhere(~np.isfinite(x))
    values = x[tuple(odd.T)]
    x[tuple(odd.T)] = 0.0
    y = x @ b
    for (row, k), value in zip(odd, values):
        y[row, present[k]] += value * b[k, present[k]]
    return y


def _multiply_batches(right):
    def run(batches):
        b, present = right.value
        for batch in _blocks(batches, max(b.shape)):
            y = _times(densify(batch, b.shape[0]), b, present)
            offsets = pa.array(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32))
            rows = pa.ListArray.from_arrays(offsets, pa.array(y.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("i"), rows], names=["i", "row"])

    return run


def _as_cells(i: np.ndarray, columns: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
    """The dense block ``y`` as cells: one per row number in ``i`` and column number in ``columns``."""
    arrays = [pa.array(np.repeat(i, len(columns)), pa.int64()), pa.array(np.tile(columns, len(i)), pa.int64()), pa.array(y.ravel())]
    return pa.RecordBatch.from_arrays(arrays, names=["i", "j", "v"])


def _multiply_to_cells(right):
    def run(batches):
        b, present, columns = right.value
        for batch in _blocks(batches, max(b.shape)):
            yield _as_cells(batch.column("i").to_numpy(), columns, _times(densify(batch, b.shape[0]), b, present))

    return run


def matmul_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C = A B`` in row form ``(i, row)``, one row per distinct i of A, ``row`` of length 1 + max j of B.

    When B is small (at most ``MAX_DENSE_CELLS`` rows x columns, checked before fetching it) it is
    shipped once per executor as a broadcast NumPy array. A's cells are gathered per row (one
    shuffle by i) and each Arrow batch of rows is multiplied by B in one BLAS call; cells of A
    in columns B has no row for contribute nothing. A larger B
    falls back to the tiles of :func:`matmul_cells`, which has no size limit.
    If either matrix is empty, so is the product.
    """
    small = collect_dense(b)
    if small is None:
        return cells_to_rows(matmul_cells(a, b, dense=False), _extent(b)[1]).select("i", "row")
    matrix, present, columns = small
    kept = a if len(columns) else a.limit(0)
    schema = T.StructType([T.StructField("i", T.LongType()), T.StructField("row", T.ArrayType(T.DoubleType()))])
    return sparse_rows(kept).mapInArrow(_multiply_batches(a.sparkSession.sparkContext.broadcast((matrix, present))), schema)


def matmul_cells(a: DataFrame, b: DataFrame, dense: bool = True) -> DataFrame:
    """``C = A B`` in cell form, one cell per (i of A, j of B), zero results included.

    Dense path: each batch of A's rows times B's columns that have cells, in one BLAS call.
    General path: tiles of A and B that share a range of k are multiplied and summed per (i, j);
    every row of A then meets every column of B, to fill in the zeros.
    """
    small = collect_dense(b) if dense else None
    if small is not None:
        matrix, present, columns = small
        right = a.sparkSession.sparkContext.broadcast((matrix[:, columns], present[:, columns], columns))
        kept = a if len(columns) else a.limit(0)
        return sparse_rows(kept).mapInArrow(_multiply_to_cells(right), "i long, j long, v double")
    spread = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Whichever of rows and columns are fewer are copied to every share of the others.
    rows, columns = a.select("i").distinct(), b.select("j").distinct()
    dealt, copied = (rows, columns) if rows.count() >= columns.count() else (columns, rows)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(dealt.columns[0]), F.lit(spread)).cast("int"))
    copied = copied.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    grid = dealt.join(copied, "part").select("i", "j")
    return grid.join(_tile_products(a, b, spread), ["i", "j"], "left").select(
        "i", F.col("j").cast("long").alias("j"), F.coalesce(F.col("v"), F.lit(0.0)).alias("v")
    )


def _tiles(m: DataFrame, outer: str, inner: str, name: str) -> DataFrame:
    """Cells gathered into square tiles: ``(tile, k, name)``, numbered along ``outer`` and ``inner``."""
    cell = F.struct(F.col(outer).cast("long").alias("at"), F.col(inner).cast("long").alias("k"), F.col("v").cast("double").alias("v"))
    keys = [F.floor(F.col(outer) / TILE).alias("tile"), F.floor(F.col(inner) / TILE).alias("k")]
    return m.groupBy(*keys).agg(F.collect_list(cell).alias(name))


def _dense_tile(cells: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(numbers, x, present)``: one row of ``x`` for each number that has cells, one column for each k of the tile."""
    at, k, v = (cells.field(c).to_numpy(zero_copy_only=False) for c in ("at", "k", "v"))
    numbers, row = np.unique(at, return_inverse=True)
    x = np.zeros((len(numbers), TILE))
    np.add.at(x, (row, k % TILE), v)
    present = np.zeros(x.shape, dtype=bool)
    present[row, k % TILE] = True
    return numbers, x, present


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch.column("left"), batch.column("right")):
            (i, x, in_x), (j, y, in_y) = _dense_tile(left.values), _dense_tile(right.values)
            if np.isfinite(x).all() and np.isfinite(y).all():
                product = x @ y.T
            else:
                # A missing cell adds nothing, also next to a value that is not finite.
                product = np.zeros((len(i), len(j)))
                for k in np.flatnonzero(in_x.any(axis=0) & in_y.any(axis=0)):
                    product[np.ix_(in_x[:, k], in_y[:, k])] += np.outer(x[in_x[:, k], k], y[in_y[:, k], k])
            yield _as_cells(i, j, product)


def _tile_products(a: DataFrame, b: DataFrame, spread: int) -> DataFrame:
    """The cells of ``A B`` whose row and column share a tile of k; each pair of tiles is one dense product.

    Tiles meet on k. If k has fewer tiles than a shuffle has partitions, A's tiles of one k are dealt over
    several shares, and B's tiles are copied to each.
    """
    rows, width = (size // TILE + 1 for size in _extent(a))
    shares = max(1, min(rows, spread // width))
    left = _tiles(a, "i", "j", "left").withColumn("share", F.pmod("tile", F.lit(shares)).cast("int")).drop("tile")
    right = _tiles(b, "j", "i", "right").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).drop("tile")
    pairs = left.join(right, ["k", "share"]).select("left", "right")
    return pairs.mapInArrow(_multiply_tiles, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))


def project_arrays(df: DataFrame, id_col: str, array_col: str, b: DataFrame) -> DataFrame:
    """Each row's array times the small matrix ``b``, as cells ``(i, j, v)`` with ``i`` from ``id_col``: no shuffle.

    Null and empty arrays give no cells; null elements count as 0, as do those missing from a short array.
    """
    small = collect_dense(b)
    if small is None:
        raise ValueError("the matrix is too large to be sent to every task, or holds values that are not finite")
    matrix, present, columns = small
    right = df.sparkSession.sparkContext.broadcast((matrix[:, columns], present[:, columns], columns))
    cell = F.transform(array_col, lambda x, j: F.struct(j.cast("long").alias("j"), F.coalesce(x.cast("double"), F.lit(0.0)).alias("v")))
    rows = df.filter(F.size(array_col) > 0).select(F.col(id_col).cast("long").alias("i"), cell.alias("cells"))
    return rows.mapInArrow(_multiply_to_cells(right), "i long, j long, v double")


def _gram_batches(width: int):
    def run(batches):
        acc = np.zeros((width, width), dtype=np.float64)
        for batch in _blocks(batches, width):
            x = densify(batch, width)
            # A missing cell adds nothing, also next to a value that is not finite.
            for row in np.flatnonzero(~np.isfinite(x).all(axis=1)):
                j = np.unique(batch.column("cells")[int(row)].values.field("j").to_numpy(zero_copy_only=False))
                j = j[j >= 0]
                acc[np.ix_(j, j)] += np.outer(x[row, j], x[row, j])
                x[row] = 0.0
            acc += x.T @ x
        yield _as_cells(np.arange(width), np.arange(width), acc)

    return run


def gram_matrix(a: DataFrame) -> DataFrame:
    """``G = Aᵀ A`` in cell form ``(a, b, v)`` over the columns present in A (both orders, so G is symmetric).

    Each row's cells are first gathered (one shuffle by i). Each task then multiplies its rows as one
    NumPy block and emits a single ``width x width`` partial sum, so the final aggregation
    merges one small matrix per task instead of one product per pair of cells. If such a sum would
    exceed ``MAX_DENSE_CELLS``, the product is made of tiles instead.
    """
    width = _extent(a)[1]
    if width * width > MAX_DENSE_CELLS:
        return matmul_cells(transpose_cells(a), a, dense=False).select(F.col("i").alias("a"), F.col("j").alias("b"), "v")
    partial = sparse_rows(a).select("cells").mapInArrow(_gram_batches(width), "i long, j long, v double")
    g = partial.groupBy(F.col("i").alias("a"), F.col("j").alias("b")).agg(F.sum("v").alias("v"))
    present = a.select("j").distinct()
    for side in ("a", "b"):
        g = g.join(F.broadcast(present.select(F.col("j").alias(side))), side, "left_semi")
    return g.select("a", "b", "v")


def singular_directions(a: DataFrame, least: float = 1e-4) -> DataFrame:
    """The directions in which A is strongest, each at right angles to all before: ``(rank, j, weight, strength, share)``.

    A direction has a weight for each column that occurs; ``strength`` is the length of A times direction, and
    ``share`` its part of the sum of all squares. Those with at most ``least`` of the first strength are left out, so
    a matrix of zeros has none. Of a direction's two signs, the one that makes its largest weight positive is taken.

    They are the eigenvectors of AᵀA. Spark sums that over all rows; only columns x columns numbers reach the driver,
    at most ``MAX_DENSE_CELLS`` of them. A wider matrix, or one with values that are not finite, raises ValueError.
    """
    n = a.select("j").distinct().count()
    if n * n > MAX_DENSE_CELLS:
        raise ValueError(f"{n} columns are too many: their products must fit into {MAX_DENSE_CELLS} cells")
    cells = gram_matrix(a).toArrow()
    columns, at = np.unique(cells.column("a").to_numpy(), return_inverse=True)
    gram = np.zeros((n, n))
    gram[at, np.searchsorted(columns, cells.column("b").to_numpy())] = cells.column("v").to_numpy()
    if not np.isfinite(gram).all():
        raise ValueError("the matrix holds values that are not finite")
    squares, vectors = np.linalg.eigh(gram)
    strengths = np.sqrt(np.maximum(squares[::-1], 0.0))
    kept = int((strengths > least * strengths[:1].sum()).sum())
    weights = vectors.T[::-1][:kept]
    largest = np.take_along_axis(weights, np.abs(weights).argmax(axis=1, keepdims=True), axis=1) if kept else weights
    strengths = strengths[:kept].repeat(n)
    table = pa.table({
        "rank": pa.array(np.arange(1, kept + 1).repeat(n), pa.int32()), "j": pa.array(np.tile(columns, kept), pa.int64()),
        "weight": (weights * np.sign(largest)).ravel(), "strength": strengths, "share": strengths**2 / max(np.trace(gram), 1e-300),
    })
    return a.sparkSession.createDataFrame(table)


def compare_matrices(a: DataFrame, b: DataFrame, tol: float = 0.0) -> DataFrame:
    """Cell-by-cell comparison: ``(n_cells, n_diff, equal)``.

    A cell present on one side only, or NaN on either side, counts as a difference, as in a
    C ``!=`` comparison. Equal infinities are equal.
    """
    joined = a.alias("l").join(b.alias("r"), ["i", "j"], "full")
    lv, rv = F.col("l.v"), F.col("r.v")
    differs = lv.isNull() | rv.isNull() | F.isnan(lv) | F.isnan(rv) | ((lv != rv) & ~(F.abs(lv - rv) <= F.lit(tol)))
    return joined.agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(differs).alias("n_diff")
    ).withColumn("equal", F.col("n_diff") == 0)


def exact_product(x: Column, y: Column) -> Column:
    """``x * y`` as an exact 38-digit integer (never wraps like 64-bit arithmetic)."""
    return x.cast(T.DecimalType(38, 0)) * y.cast(T.DecimalType(38, 0))


def dot_product(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``(n_terms, dot)``: exact sum of ``x * y`` over rows where both are non-null.

    Partial sums are formed in every task and merged in one final aggregate.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(
        F.count_if(both).alias("n_terms"),
        F.coalesce(F.sum(F.when(both, exact_product(F.col(x), F.col(y)))), F.lit(0).cast(T.DecimalType(38, 0)))
        .cast(T.DecimalType(38, 0))
        .alias("dot"),
    )


def block_dot_products(df: DataFrame, order, n_blocks: int, x: str = "x", y: str = "y") -> DataFrame:
    """Each contiguous block's share of the dot product: ``(block, n_terms, dot)``.

    Rows are numbered in ``order`` over the whole table (nulls included); ``size = ceil(n/P)``
    and ``block = seq div size``. Partial sums per block are merged across tasks.
    """
    size = block_size(df.count(), n_blocks)
    numbered = with_global_index(df, order, name="_seq")
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return numbered.groupBy(F.floor(F.col("_seq") / F.lit(size)).cast("long").alias("block")).agg(
        F.count_if(both).alias("n_terms"),
        F.coalesce(F.sum(F.when(both, exact_product(F.col(x), F.col(y)))), F.lit(0)).cast(T.DecimalType(38, 0)).alias("dot"),
    )

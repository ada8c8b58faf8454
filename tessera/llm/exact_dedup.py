"""Exact duplicates by content sort: equal texts end up side by side and neighbours are compared in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import attach_group_values, row_key
from tessera.session import stored

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD = 32
CARRIED = ("id", "length", "digest", "row_key")
RUNS = "id long, length long, digest string, row_key long, place long, run long, border string"
ROWS_PER_PART = 1 << 33


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the runs of equal neighbouring texts, across batches.

    A run may go on in the next or previous partition if it has the partition's first or last digest. The text
    of each such run follows at the end, in a row of its own.
    """
    run = place = TaskContext.get().partitionId() * ROWS_PER_PART
    text_before = first_digest = last_digest = None
    first, last = {}, {}
    names = [*CARRIED, "place", "run", "border"]
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text, digest = batch.column("content"), batch.column("digest")
        starts = np.ones(batch.num_rows, dtype=bool)
        starts[0] = text[0].as_py() != text_before
        starts[1:] = pc.not_equal(text.slice(1), text.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
        text_before = text[batch.num_rows - 1].as_py()
        runs = run + np.cumsum(starts)
        run = int(runs[-1])
        if first_digest is None:
            first_digest = digest[0]
        if digest[batch.num_rows - 1] != last_digest:
            last_digest, last = digest[batch.num_rows - 1], {}
        for wanted, texts in ((first_digest, first), (last_digest, last)):
            found = pc.equal(digest, wanted).to_numpy(zero_copy_only=False) & starts
            texts.update((int(runs[k]), text[k].as_py()) for k in np.flatnonzero(found))
        places = pa.array(np.arange(place, place + batch.num_rows))
        place += batch.num_rows
        columns = [*(batch.column(c) for c in CARRIED), places, pa.array(runs), pa.nulls(batch.num_rows, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=names)
    for number, content in (first | last).items():
        unset = [pa.nulls(1, pa.string() if c == "digest" else pa.int64()) for c in (*CARRIED, "place")]
        yield pa.RecordBatch.from_arrays([*unset, pa.array([number]), pa.array([content])], names=names)


def content_groups(rows: DataFrame) -> DataFrame:
    """``rows`` (id, length, digest, row_key, content) without their content, but with the number ``run`` that
    rows of equal content share and a ``place`` of their own.

    Sampled splitters deal the rows by (start of text, digest, rank), so rows of equal content fill as many
    neighbouring partitions as they need. Each partition is sorted, and runs of equal neighbours are counted as
    one. Where a run may cross a border, the texts on both sides are compared in full. Digests only shorten
    the splitters: texts that share one by chance stay apart. Within a run, rows are ranked by length
    (longest first), then id (nulls last).
    """
    head = F.substring("content", 1, HEAD)
    rank = [F.col("length").desc(), F.col("id").asc_nulls_last(), F.col("tie")]
    placed = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(head, F.col("digest"), *rank)
    ordered = placed.sortWithinPartitions(head, F.col("digest"), F.col("content"), *rank).select(*CARRIED, "content")
    runs = stored(ordered.mapInArrow(_number_runs, RUNS), "content-runs")
    # Two texts a partition, as long as no digests clash.
    same = Window.partitionBy("border")
    borders = runs.filter(F.col("border").isNotNull()).select("run", F.min("run").over(same).alias("_first"))
    crossing = stored(borders.filter(F.col("run") != F.col("_first")), "content-borders")
    joined = runs.filter(F.col("border").isNull()).drop("border").join(F.broadcast(crossing), "run", "left")
    return joined.withColumn("run", F.coalesce("_first", "run")).drop("_first")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, digest`` (of the text without white space)
    and ``row_key``.

    Of equal texts the one with most code points stays, then the smallest id (nulls last), then
    one of the repeated rows. A null text counts as empty. Texts never reach the driver.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.char_length(text).cast("long").alias("length"),
        F.sha2(content, 256).alias("digest"),
        row_key(id_col, text_col).alias("row_key"),
        content.alias("content"),
    )
    best = F.struct((-F.col("length")).alias("l"), F.col("id").isNull().alias("n"), F.col("id").alias("i"), F.col("place").alias("p"))
    found = content_groups(rows).select("id", "digest", "row_key", "run", best.alias("rank"))
    groups = stored(found.groupBy("run").agg(F.count(F.lit(1)).alias("group_size"), F.min("rank").alias("best")), "content-groups")
    joined = attach_group_values(found, groups, "run", "group_size")
    return joined.select(
        "id", F.col("best.i").alias("keep_id"), "group_size", (F.col("rank") == F.col("best")).alias("kept"), "digest", "row_key"
    )


def document_copies(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays in its place."""
    found = exact_duplicates(docs)
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.streaming import logs


def _split_copy(src_dir, names, parts, shuffle_seed=None):
    """A scratch copy of tables cut into several files, so a stream sees several micro-batches."""
    out = tempfile.mkdtemp(prefix="tessera-split-")
    for name in names:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        if shuffle_seed is not None:
            import numpy as np

            order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
            table = table.take(order)
        folder = os.path.join(out, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        for k in range(parts):
            pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k:03d}.parquet"))
    for name in ("shop_users", "shop_products"):
        if name not in names:
            os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    return out


def test_publish_across_batches_skips_ticks_that_come_again(spark, tmp_path):
    """Made-up ticks: the second file repeats some of the first, the third brings nothing new."""
    folder = tmp_path / "in"
    files = [range(5, 15), range(0, 20), range(3, 9), range(18, 25)]
    ticks = 0
    for n, ids in enumerate(files):
        rows = spark.createDataFrame([(k,) for k in ids], "tick_id long")
        rows.withColumn("ts", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(str(folder))
        stream = spark.readStream.schema("tick_id long, ts timestamp_ntz").parquet(str(folder))
        out = logs.publish(stream, str(tmp_path / "log"), str(tmp_path / "checkpoint"))
        seen = sorted((r["offset"], r["tick_id"]) for r in out.collect())
        assert [offset for offset, _ in seen] == list(range(len(seen)))
        assert seen[:ticks] == (before if n else [])
        before, ticks = seen, len(seen)
    assert [tick for _, tick in seen] == [*range(5, 15), *range(0, 5), *range(15, 20), *range(20, 25)]

"""Shards of nearly equal size by histogram sort: exact counts refine the cut points, then one exchange."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import number_within, stored_rows

CELLS = 32
TOLERANCE = 0.005
LOWEST = -(2**63)


def _search(value: Column, cuts: list[int], lo: int = 0, hi: int | None = None) -> Column:
    """Number of sorted ``cuts`` that are at most ``value``, by binary search in one expression."""
    hi = len(cuts) if hi is None else hi
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value >= F.lit(cuts[mid]), _search(value, cuts, mid + 1, hi)).otherwise(_search(value, cuts, lo, mid))


def _refine(rows: DataFrame, key: str, size: str, targets: list[float], slack: float) -> dict[int, int]:
    """Cuts of ``key`` with the exact total ``size`` below each, dense enough around every target.

    Each pass sums sizes between probes in all partitions at once, then probes again inside the
    interval that holds a target still further than ``slack`` from both of its ends.
    """
    lo, hi, total = rows.agg(F.min(key), F.max(key), F.sum(size)).first()
    if lo is None:
        return {0: 0}
    known = {lo: 0, hi + 1: total}
    while True:
        cuts = sorted(known)
        probes = set()
        for target in targets:
            a, b = _around(known, cuts, target)
            if min(target - known[a], known[b] - target) > slack:
                probes.update(a + (b - a) * i // CELLS for i in range(1, CELLS))
        probes = sorted(probes - known.keys())
        if not probes:
            return known
        sums = dict(rows.groupBy(_search(F.col(key), probes)).agg(F.sum(size)).collect())
        known.update(zip(probes, accumulate(sums.get(i, 0) for i in range(len(probes)))))


def _around(known: dict[int, int], cuts: list[int], target: float) -> tuple[int, int]:
    """The neighbouring cuts between which ``target`` lies."""
    at = min(max(bisect_right(cuts, target, key=known.get), 1), len(cuts) - 1)
    return cuts[at - 1], cuts[at]


def _nearest(known: dict[int, int], target: float) -> int:
    return min(known, key=lambda cut: (abs(known[cut] - target), cut))


def shard_by_size(df: DataFrame, shards: int, key: str, size: str, tolerance: float = TOLERANCE) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1, contiguous in ``key``) and ``slot`` (gapless from 0 in the shard).

    Every cut is off by at most ``tolerance`` of the mean shard, or by half of one row. ``key`` is
    an integer column; nulls sort first. A key value too heavy for one cut is cut again by row
    number, so repeated keys and repeated rows are spread as well. Input columns named ``shard``
    or ``slot`` are replaced. An empty table gives an empty result.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    rows = stored_rows(df.select(*columns), "shard-rows")
    lowest, total = rows.agg(F.min(key), F.sum(size)).first()
    rows = rows.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(max((lowest or 0) - 1, LOWEST)).cast("long")))
    targets = [(total or 0) * i / shards for i in range(1, shards)]
    slack = tolerance * (total or 0) / shards
    known = _refine(rows, "_key", size, targets, slack)

    far = {t: _around(known, sorted(known), t)[0] for t in targets if abs(known[_nearest(known, t)] - t) > slack}
    weights = rows.filter(F.col("_key").isin(sorted(set(far.values())))).groupBy("_key").count() if far else None
    repeated = {value for value, n in weights.collect() if n > 1} if weights else set()

    shard = F.lit(0)
    inner: dict[int, dict[int, int]] = {}
    for target in targets:
        value = far.get(target)
        if value not in repeated:
            shard = shard + (F.col("_key") >= F.lit(_nearest(known, target))).cast("int")
            continue
        if value not in inner:
            inside = [t - known[value] for t in targets if far.get(t) == value]
            inner[value] = _refine(rows.filter(F.col("_key") == F.lit(value)), "_row", size, inside, slack)
        row = _nearest(inner[value], target - known[value])
        past = (F.col("_key") > F.lit(value)) | ((F.col("_key") == F.lit(value)) & (F.col("_row") >= F.lit(row)))
        shard = shard + past.cast("int")
    placed = number_within(rows.withColumn("shard", shard.cast("int")), "shard", "slot")
    return placed.select(*columns, "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each document goes: shards of near-equal bytes (UTF-8 text plus an 8-byte id) in order of ``doc_id``.

    The text's checksum lets a reader confirm a shard's content; a null text counts as empty.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_by_size(rows, shards, "doc_id", "size")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

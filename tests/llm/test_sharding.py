import zlib
from collections import defaultdict

from tessera.llm.sharding import document_shards, shard_by_size


def _check_slots(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_have_near_equal_bytes(spark):
    rows = [(k * k % 10007, 10 + k % 50) for k in range(6000)]
    out = shard_by_size(spark.createDataFrame(rows, "k long, size long"), 7, "k", "size").collect()
    totals = defaultdict(int)
    for row in out:
        totals[row["shard"]] += row["size"]
    mean = sum(size for _, size in rows) / 7
    assert sorted((r["k"], r["size"]) for r in out) == sorted(rows)
    assert len(totals) == 7 and all(abs(t - mean) < 0.02 * mean for t in totals.values())
    _check_slots(out)


def test_repeated_key_is_spread(spark):
    rows = [(5 if k % 3 else k, 10) for k in range(3000)]
    out = shard_by_size(spark.createDataFrame(rows, "k long, size long"), 6, "k", "size").collect()
    counts = defaultdict(int)
    for row in out:
        counts[row["shard"]] += 1
    assert sorted(counts) == list(range(6)) and max(counts.values()) - min(counts.values()) <= 20
    _check_slots(out)


def test_documents_with_nulls_and_repeats(spark, odd_documents):
    out = document_shards(odd_documents, shards=3).collect()
    texts = [r["text"] or "" for r in odd_documents.collect()]
    assert sorted(r["size"] for r in out) == sorted(len(t.encode()) + 8 for t in texts)
    assert sorted(r["text_crc32"] for r in out) == sorted(zlib.crc32(t.encode()) for t in texts)
    _check_slots(out)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert document_shards(empty).collect() == []
    clash = spark.createDataFrame([(1, 5, 99, 98), (2, 5, 99, 98)], "k long, size long, shard long, slot long")
    assert sorted(r["shard"] for r in shard_by_size(clash, 2, "k", "size").collect()) == [0, 1]

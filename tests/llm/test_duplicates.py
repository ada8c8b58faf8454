import hashlib
import re
from collections import defaultdict

import xxhash

from tessera.llm.exact_dedup import content_groups, document_copies, exact_duplicates
from tessera.llm.simhash import close_fingerprints, document_families, near_duplicates
from tessera.llm.tables import keep_rows, read_documents


def _texts(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def _same_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return {hashlib.sha256(k.encode()).hexdigest(): (len(g), min(g)[3]) for k, g in groups.items()}


def _check_exact(df):
    out = document_copies(df).collect()
    expected = _same_groups(_texts(df))
    kept = [r["text_sha256"] for r in out if r["kept"]]
    assert len(out) == df.count()
    assert sorted(kept) == sorted(expected)
    assert all((r["group_size"], r["keep_id"]) == expected[r["text_sha256"]] for r in out)


def test_exact_duplicates_match_brute_force(spark, sf, odd, odd_documents):
    for df in (odd_documents, read_documents(spark, sf), read_documents(spark, odd)):
        _check_exact(df)


def test_large_group_of_repeated_rows(spark):
    rows = [(k % 7, "the same text", k) if k % 2 else (k, f"text {k}", k) for k in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, extra long")
    _check_exact(df)
    kept = keep_rows(df, exact_duplicates(df))
    assert kept.columns == df.columns and kept.count() == 1001


def test_texts_of_one_digest_stay_apart_across_partitions(spark):
    """All rows get the same made-up digest, so only the texts themselves tell the groups apart."""
    rows = [(k, k % 50, "one digest", k, "same start of the text " * 3 + "abc"[k % 3]) for k in range(3000)]
    df = spark.createDataFrame(rows, "id long, length long, digest string, row_key long, content string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = content_groups(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = defaultdict(set)
    for r in found:
        groups[r["run"]].add(r["id"])
    assert sorted(map(sorted, groups.values())) == [list(range(k, 3000, 3)) for k in range(3)]
    assert len({r["place"] >> 33 for r in found}) > 1 and len({r["place"] for r in found}) == 3000


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert document_copies(empty).collect() == [] and document_families(empty).collect() == []


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    grams = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _check_families(df):
    rows = [(doc_id, _fingerprint(text)) for doc_id, text in _texts(df)]
    prints = sorted({f for _, f in rows})
    root = {f: f for f in prints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for n, a in enumerate(prints):
        for b in prints[:n]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    smallest = defaultdict(lambda: None)
    for doc_id, f in rows:
        if doc_id is not None:
            known = smallest[find(f)]
            smallest[find(f)] = doc_id if known is None else min(known, doc_id)
    expected = sorted(((d, f"{f:016x}", smallest[find(f)]) for d, f in rows), key=repr)
    assert sorted((tuple(r) for r in document_families(df).collect()), key=repr) == expected


def test_families_match_brute_force(spark, sf, odd_documents):
    _check_families(odd_documents)
    _check_families(read_documents(spark, sf))


def test_one_document_of_each_family_stays(spark, odd_documents):
    kept = keep_rows(odd_documents, near_duplicates(odd_documents))
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == [1, 10, 4, 7, 7, 8, None]


def test_close_fingerprints_match_brute_force(spark):
    base = [0, 0x0123456789ABCDEF, 0xFFFFFFFFFFFFFFFF]
    flips = [(), (0,), (31,), (32,), (63,), (0, 1), (0, 33), (1, 2, 3), (1, 2, 40), (1, 40, 41), (40, 41, 42), (1, 2, 3, 4), (5, 6, 50, 51)]
    prints = sorted({b ^ sum(1 << bit for bit in f) for b in base for f in flips})
    signed = [(f - (1 << 64) if f >> 63 else f,) for f in prints]
    for bits in range(4):
        expected = {frozenset((a, b)) for (a,) in signed for (b,) in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        got = {frozenset(r) for r in close_fingerprints(spark.createDataFrame(signed, "fingerprint long"), bits).collect()}
        assert got == expected

import random
import re
from collections import Counter

import pytest

from tessera.llm.spelling import document_words, follow_forms, spelling_variants
from tessera.llm.tables import read_documents


def _one_off(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :]


def _brute_force(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_off(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def _made_up_counts():
    """Made-up words of few letters, so that many are one letter apart, with ties in their counts."""
    rng = random.Random(11)
    words = {"".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(900)}
    words |= {"a" * n for n in range(3, 40)} | {"naïve", "naive", "naïves", "ÿÿÿÿÿ", "ÿÿÿÿ÷"}
    return {w: rng.choice((1, 2, 3, 3, 4, 8, 17, 40, 100, 1000)) for w in sorted(words)}


def test_variants_match_brute_force(spark):
    counts = _made_up_counts()
    rows = [(w, n - n // 2, 0) for w, n in counts.items()] + [(w, n // 2, 1) for w, n in counts.items()] + [(None, 5, 2)]
    out = spelling_variants(spark.createDataFrame(rows, "word string, n long, signature long")).collect()
    assert len(out) == len(set(out)) and set(map(tuple, out)) == _brute_force(counts)


def test_words_of_documents(spark, sf, odd, odd_documents):
    for df in (read_documents(spark, sf), read_documents(spark, odd), odd_documents):
        expected = Counter()
        for row in df.select("doc_id", "text").collect():
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
            expected.update((row["doc_id"], w) for w in re.findall("[a-zÀ-ÿ]+", lower))
        found = Counter()
        for r in document_words(df).collect():
            found[r["id"], r["word"]] += r["n"]
        assert found == expected


def test_long_chain_of_forms(spark):
    chain = [(f"w{n}", f"w{n + 1}") for n in range(20)]
    roots = follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {r["root"] for r in roots} == {"w20"} and len(roots) == 20


def test_empty_table_and_refused_settings(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).collect() == []
    assert document_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(empty, ratio=1)

import random

from tessera.llm.periodic_runs import document_runs, periodic_runs, solve_tile, tiles, z_function
from tessera.llm.tables import read_documents


def _brute_force(words):
    """Every run by trying all periods at all places."""
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in runs.items())


def _collapsed(words, runs):
    dropped = {at for start, period, length in runs for at in range(start + period, start + length)}
    return " ".join(w for at, w in enumerate(words) if at not in dropped)


def _texts():
    """Made-up texts over few words, with stretches that repeat, overlap and lie inside each other."""
    rng = random.Random(5)
    texts = [" ".join(["same"] * 5000), " ".join(["a", "b"] * 400 + ["a"] * 9 + ["b", "a"] * 30)]
    for n in range(300):
        words = []
        while len(words) < rng.choice((5, 8, 40, 300)):
            unit = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.choice((1, 2, 3, 5, 8, 17, 40)))]
            words += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))]
        texts.append(" ".join(words))
    return texts


def _check(df, id_col="doc_id"):
    out = {(r["id"], r["n_words"], str([tuple(x) for x in r["runs"]]), r["collapsed"]) for r in periodic_runs(df).collect()}
    expected = set()
    for row in df.select("doc_id", "text").collect():
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        runs = _brute_force(words) if len(words) < 6000 else []
        expected.add((row["doc_id"], len(words), str(runs), _collapsed(words, runs)))
    assert out == expected


def test_runs_match_brute_force(spark, odd):
    _check(spark.createDataFrame([(n, t, n) for n, t in enumerate(_texts())], "doc_id long, text string, span long"))
    _check(read_documents(spark, odd))


def test_odd_documents(spark, odd_documents):
    assert periodic_runs(odd_documents).count() == odd_documents.count()
    _check(odd_documents.filter("coalesce(length(text), 0) < 1000"))


def test_best_run_is_chosen_exactly(spark):
    # Made-up text: 9 of 2 words and 18 of 4 have the same ratio, so the earlier one wins.
    text = " ".join(list("ababababa") + ["x"] + list("cdefcdefcdefcdefcd"))
    row = document_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 0, 9, 2, 4500)


def test_long_run_spans_many_tiles():
    import numpy as np

    words = np.array([n % 100 for n in range(20_000)], np.int32)
    found = [piece for a, b, anchor, span in tiles(words) for piece in solve_tile(words[a:b].tolist(), anchor - a, span)]
    assert {period for period, _, _ in found} == {100} and len(found) > 100


def test_z_function():
    assert z_function([1, 1, 2, 1, 1, 2, 1]) == [7, 1, 0, 4, 1, 0, 1] and z_function([]) == []


def test_empty_table(spark):
    assert document_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

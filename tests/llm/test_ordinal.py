import numpy as np

from tessera.llm.ordinal import fit, graded_documents, score, train


def _loss(rows, grades, weights, cuts):
    """Mean negative log-likelihood of an ordered logistic model, one row at a time."""
    total = 0.0
    for found, grade in zip(rows, grades):
        above = [1.0, *(1 / (1 + np.exp(cut - weights[found].sum())) for cut in cuts), 0.0]
        total -= np.log(above[grade] - above[grade + 1])
    return total / len(rows)


def _plain_maximum(rows, grades, n_features, n_cuts):
    """Least loss found by trying ever smaller steps along each parameter in turn."""
    x = np.concatenate([np.zeros(n_features), np.linspace(-1, 1, n_cuts)])

    def value(p):
        cuts = p[n_features:]
        return _loss(rows, grades, p[:n_features], cuts) if (np.diff(cuts) > 0).all() else np.inf

    best, step = value(x), 1.0
    while step > 1e-3:
        moved = False
        for k in range(len(x)):
            for change in (step, -step):
                y = x.copy()
                y[k] += change
                if (found := value(y)) < best - 1e-9:
                    x, best, moved = y, found, True
        step = step if moved else step / 2
    return best


def test_fit_reaches_the_greatest_likelihood():
    rng = np.random.default_rng(5)
    effect = np.array([2.0, -2.0, 1.0, -1.5])
    rows = [np.flatnonzero(rng.random(4) < 0.5).astype(np.int32) for _ in range(250)]
    noise = rng.logistic(size=250)
    grades = np.array([int(effect[r].sum() + e > -0.7) + int(effect[r].sum() + e > 0.9) for r, e in zip(rows, noise)])
    model = fit(rows, grades, 3)
    assert _loss(rows, grades, model.weights, model.thresholds) < _plain_maximum(rows, grades, 4, 2) + 1e-3
    assert (np.sign(model.weights[:4]) == np.sign(effect)).all() and (np.diff(model.thresholds) > 0).all()


def _made_up_ratings(spark):
    """Made-up texts: each holds a word that tells its grade most of the time."""
    rng = np.random.default_rng(8)
    words = ["faulty", "middling", "splendid"]
    filler = ["lamp", "river", "stone", "cloud", "bread", "paper"]
    rows = []
    for n in range(600):
        grade = int(rng.integers(3))
        shown = grade if rng.random() < 0.95 else int(rng.integers(3))
        rows.append((n, " ".join([*rng.choice(filler, 5), words[shown]]), grade))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int")


def test_grades_of_unseen_documents(spark):
    rated = _made_up_ratings(spark)
    model = train(rated.filter("doc_id < 400"), rated.select("doc_id", "grade"))
    out = score(rated.filter("doc_id >= 400"), model).collect()
    right = [round(r["expected_grade"]) == r["grade"] for r in out]
    assert len(out) == 200 and np.mean(right) > 0.9
    assert all(0 <= r["top_probability"] <= 1 and r["top_probability"] <= r["expected_grade"] for r in out)


def test_every_odd_document_gets_a_grade(spark, odd_documents):
    rated = _made_up_ratings(spark)
    grades = rated.select("doc_id", "grade")
    model = train(rated, grades.unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, grade int")))
    named = odd_documents.selectExpr("*", "'mine' AS top_probability", "doc_id AS weights")
    out = score(named, model)
    assert out.columns == ["doc_id", "text", "part", "weights", "expected_grade", "top_probability"]
    found = {r["part"]: (r["expected_grade"], r["top_probability"]) for r in out.collect()}
    assert len(found) == odd_documents.count() and all(np.isfinite(v).all() for v in found.values())
    # Equal texts, null and empty ones included, are graded alike.
    assert found[0] == found[1] and found[3] == found[4] == found[10] and found[6] == found[7]
    assert score(named.limit(0), model).count() == 0


def test_repeated_or_missing_ratings(spark):
    rated = _made_up_ratings(spark)
    grades = rated.select("doc_id", "grade")
    once = train(rated, grades)
    twice = train(rated, grades.unionByName(grades.selectExpr("doc_id", "2 AS grade")))
    assert np.allclose(once.weights, twice.weights, atol=1e-6) and np.allclose(once.thresholds, twice.thresholds, atol=1e-6)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    unrated = graded_documents(rated, labels).collect()
    assert len(unrated) == 600 and np.allclose([r["top_probability"] for r in unrated], 1 / 3)

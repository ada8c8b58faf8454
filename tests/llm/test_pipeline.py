import random

from pyspark.sql import functions as F

import corpus_pipeline

# Made-up words, none of them with a meaning; three stand for toxic ones.
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "dor", "fis", "gem") for c in ("o", "a", "et", "in", "us")]
TOXIC = ["zugzrak", "vruxxol", "qaxxtil"]


def _text(rng, n=60, extra=()):
    words = [rng.choice(WORDS) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(n), word)
    return " ".join(words)


def _tables(spark, folder):
    rng = random.Random(7)
    texts = {n: _text(rng, extra=TOXIC if n % 4 == 0 else ()) for n in range(400)}
    item = _text(rng, 20) + " 25 apples"
    texts |= {
        1001: texts[1],
        1002: texts[1].replace(" ", "\n "),
        1003: _text(rng, 2000),
        1005: _text(rng, 30) + " " + item.replace("25", "31") + " " + _text(rng, 30),
    }
    texts[1004] = texts[1003] + " " + WORDS[0]
    rows = [*texts.items(), (1, texts[1]), (2000, None), (2001, ""), (None, texts[3])]
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row_key string").write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n % 4 == 0)) for n in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_stages_drop_faulty_documents_and_keep_clean_ones(spark, tmp_path):
    texts = _tables(spark, tmp_path)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    clean = {n for n in range(400) if n % 4}
    assert clean - kept <= {1, 3} and not {n for n in range(400) if n % 4 == 0} & kept
    assert len(kept & {1, 1001, 1002}) == 1
    assert len(kept & {3, None}) == 1
    assert len(kept & {1003, 1004}) == 1
    assert 1005 not in kept
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").isEmpty()


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    _tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() == 0, name
        assert name == "packing" or out.columns == docs.columns

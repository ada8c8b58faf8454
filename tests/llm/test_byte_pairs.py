import base64
import hashlib
import os
import random

import pytest
import tiktoken

from tessera.llm.byte_pairs import SPLIT, BytePairCoder, coded_documents, encode_texts, read_ranks
from tessera.llm.tables import read_documents
from tessera.llm.tokens import tokenizer_file

FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def reference():
    """The tiktoken library with the same vocabulary."""
    ranks = {token: rank for rank, token in enumerate(read_ranks(tokenizer_file(FILE)))}
    return tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder():
    return BytePairCoder(tokenizer_file(FILE))


def _ids(reference, text):
    return b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(text or ""))


def test_ids_equal_tiktoken_on_odd_texts(reference, coder):
    # Made-up texts: control signs, unassigned letters, long runs without a space, contractions, emoji.
    rng = random.Random(3)
    signs = [chr(c) for c in range(0x3100) if chr(c).encode("utf-8", "ignore")] + ["😀", "👩‍👩‍👧", "\U00011de0", "՘", "漢字", " ", "  ", "\n", "'s", "'ll"]
    texts = ["", "\0", "it's we'll  they'd\t\n x ", "a" * 70_000, "ab" * 30_000 + " " + "7" * 5000, "▁▁ <unknown> <|endoftext|>"]
    texts += ["".join(rng.choices(signs, k=300)) for _ in range(300)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == _ids(reference, text)
        assert coder.decode(ids) == text.encode()


def test_text_of_several_slices(reference, coder):
    text = " ".join(f"word{n} {n % 7}\n" for n in range(150_000))
    assert coder.encode(text) == _ids(reference, text)


def test_documents(spark, sf, odd, odd_documents, reference):
    for df in (odd_documents, read_documents(spark, odd), read_documents(spark, sf)):
        out = sorted(map(tuple, coded_documents(df.withColumnRenamed("lang", "ids")).collect()), key=str)
        expected = []
        for row in df.select("doc_id", "text").collect():
            ids, text = _ids(reference, row["text"]), (row["text"] or "").encode()
            expected.append((row["doc_id"], len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
        assert out == sorted(expected, key=str)


def test_empty_table(spark):
    assert coded_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_null_text_has_no_ids(spark):
    rows = encode_texts(spark.createDataFrame([(None, None)], "doc_id long, text string"), tokenizer_file(FILE)).collect()
    assert [tuple(r) for r in rows] == [(None, b"")]


def test_incomplete_vocabulary_is_refused(tmp_path):
    path = os.path.join(tmp_path, "ranks")
    with open(path, "wb") as file:
        file.write(b"\n".join(base64.b64encode(t) + b" %d" % n for n, t in enumerate((b"a", b"b", b"ab"))))
    with pytest.raises(ValueError):
        read_ranks(path)

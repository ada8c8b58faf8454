import struct
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.packing import assemble_sequences, cut_documents, pack_pieces, packed_documents, plan_sequences
from tessera.llm.tables import read_documents
from tessera.llm.token_files import tokenized_documents
from tessera.llm.tokens import Encoder, tokenizer_file
from tessera.llm.word_coding import decode_words, encode_words

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ENCODERS = {name: Encoder(tokenizer_file(name)) for name in FILES}
# Made-up texts with white space, separators and control strings that tokenizers treat specially.
ODD_TEXTS = [" a", "a ", "a  b\n\n c\t\td", "\n", "it's  'S <|endoftext|> x", "a\x1cb \x1f c", "é ́x", "ΑΣ Σ. 漢字 １２", "\xa0a b\x85c"]


@lru_cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _expected(name, text):
    return _tokenizer(name).encode(text, add_special_tokens=False).ids


def _ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_library(name):
    for text in ODD_TEXTS:
        assert _ids(ENCODERS[name].encode(text)) == _expected(name, text), repr(text)
    assert ENCODERS[name].encode(None) == b"" == ENCODERS[name].encode("")
    long_text = "some words, and more\n" * 120_000
    assert _ids(ENCODERS[name].encode(long_text)) == _expected(name, long_text)


@pytest.mark.parametrize("name", FILES)
def test_capitals_with_marks_that_compose_only_in_lower_case(name):
    for letter in ("J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a", "\u03aa\u0301", "A\u030a", "I\u0307"):
        for text in (f"{letter}ok", f"An {letter} {letter.lower()}, OK", f"{letter}{letter}."):
            assert _ids(ENCODERS[name].encode(text)) == _expected(name, text), ascii(text)


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("aAbé1 .'s\n\t\r\x0b\x1d\xa0́漢<|>"), max_size=40))
def test_encoder_equals_the_library_on_generated_texts(text):
    for name, encoder in ENCODERS.items():
        assert _ids(encoder.encode(text)) == _expected(name, text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=200))
def test_word_coding_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    words, escaped = encode_words(values)
    assert decode_words(words, escaped, len(values)).tolist() == values.tolist()


def test_word_coding_is_dense():
    words, escaped = encode_words(np.full(6000, 4000, np.uint64))
    assert len(words) == 1200 and len(escaped) == 0


def _check_files(df):
    order = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in df.select("doc_id", "text").collect()))
    expected = defaultdict(list)
    for unknown, doc_id, text in order:
        ids = [*_expected(FILES[1], text), 1]
        expected[None if unknown else doc_id].append((len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
    got, at = defaultdict(list), 0
    for row in sorted(tokenized_documents(df).collect(), key=lambda r: r["start"]):
        assert row["start"] == at
        at += row["n_tokens"]
        got[row["doc_id"]].append((row["n_tokens"], row["ids_crc32"]))
    assert [d for d in got if d is not None] == sorted(d for d in got if d is not None)
    assert {d: sorted(v) for d, v in got.items()} == {d: sorted(v) for d, v in expected.items()}


def test_token_files_round_trip(spark, sf, odd_documents):
    _check_files(odd_documents)
    _check_files(read_documents(spark, sf))
    assert tokenized_documents(odd_documents.limit(0)).collect() == []


def _check_layout(rows):
    """Pieces cover each document once and each sequence without gaps; returns the share of padding."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    used = padded = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024
        used += at
        padded += 0 if at.bit_count() == 1 else 1024 - at
    return padded / (used + padded)


def test_packed_documents_cover_all_ids(spark, sf):
    df = read_documents(spark, sf)
    rows = packed_documents(df).collect()
    pieces = defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
    assert _check_layout(rows) < 0.02
    for doc_id, text in df.select("doc_id", "text").limit(100).collect():
        ids, at = [*_expected(FILES[0], text or ""), 0], 0
        for row in sorted(pieces[doc_id], key=lambda r: r["start"]):
            part = ids[at : at + row["length"]]
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += row["length"]
        assert at == len(ids)


def test_packing_odd_documents(spark, odd_documents):
    rows = packed_documents(odd_documents).collect()
    _check_layout(rows)
    assert sum(r["start"] == 0 for r in rows) == odd_documents.count()
    assert packed_documents(odd_documents.limit(0)).collect() == []


def test_assembled_sequences_hold_the_pieces(spark, odd_documents):
    pieces = cut_documents(odd_documents, tokenizer_file(FILES[0]))
    packed = pack_pieces(pieces.withColumn("step", F.lit("clash")).drop("step"))
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in assemble_sequences(packed).collect()}
    assert all(len(ids) == 4096 or (len(ids) // 4).bit_count() == 1 for ids in whole.values())
    for row in packed.collect():
        at = 4 * row["offset"]
        assert whole[row["sequence_id"]][at : at + 4 * row["length"]] == bytes(row["ids"])


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 1024), st.integers(1, 500), max_size=30))
def test_plan_places_every_piece_once(counts):
    plan = plan_sequences(counts)
    ranks = defaultdict(list)
    windows = defaultdict(list)
    for length, start, end, first, offset in plan.table:
        ranks[length].append((start, end))
        for k in range(end - start):
            windows[first + k].append((offset, length))
    for length, n in counts.items():
        assert [0, *(e for _, e in sorted(ranks[length]))] == [*(s for s, _ in sorted(ranks[length])), n]
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024

"""Byte-level BPE: a sentencepiece model is written from a vocabulary's ranks and encodes each part of a text.

A vocabulary file has one token per line: its bytes in base64 and its rank, which is also its id.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.tables import sized_batches
from tessera.llm.tokens import CACHED_LETTERS, text_slices, tokenizer_file

# How a text is split before encoding: contractions, then letters, digits or other signs with a space before them, then white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_PARTS = 200_000
# Field numbers and values of a sentencepiece model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
NORMAL, UNKNOWN = 1, 2
BPE = b"\x18\x02"
IDENTITY = b"\x0a\x08identity" + b"\x18\x00\x20\x00\x28\x00"


def _field(number: int, content: bytes) -> bytes:
    """A length-delimited protocol buffer field."""
    size, left = bytearray(), len(content)
    while left > 127:
        size.append(left & 127 | 128)
        left >>= 7
    size.append(left)
    return bytes([number << 3 | 2]) + size + content


def spell(token: bytes) -> str:
    """One letter per byte; a model cannot hold the letter of byte 0, so that is a letter beyond the other 255."""
    return token.decode("latin-1").replace("\0", "Ā")


def unspell(piece: str) -> bytes:
    return piece.replace("Ā", "\0").encode("latin-1")


def piece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with ``tokens`` in order of rank: the lower the rank, the sooner a pair is merged.

    The model takes text as it is: no normalisation, no added or removed spaces.
    """

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(PIECES, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind]))

    pieces = [piece(spell(token), -rank, NORMAL) for rank, token in enumerate(tokens)]
    return b"".join((*pieces, piece("<unknown>", 0, UNKNOWN), _field(TRAINER, BPE), _field(NORMALIZER, IDENTITY)))


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a vocabulary file in order of rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    if len({t for t in ranks.values() if len(t) == 1}) < 256:
        raise ValueError("every single byte must be a token")
    return [ranks[rank] for rank in range(len(ranks))]


def _unsettled_signs() -> set[str]:
    """Signs that ``regex`` takes for letters or digits and tiktoken does not, as their Unicode versions differ."""
    signs = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    found = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("signs", pat_str=kind, mergeable_ranks=single, special_tokens={})
        found |= set(regex.findall(kind, signs)) - set(known.decode(known.encode_ordinary(signs)))
    return found


class BytePairCoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, equal to tiktoken's, and texts of ids.

    Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        tokens = read_ranks(path)
        self.model = SentencePieceProcessor(model_proto=piece_model(tokens))
        self.tokens = [unspell(self.model.id_to_piece(n)) for n in range(len(tokens))]
        self.unsettled = _unsettled_signs()
        self.no_letters = dict.fromkeys(map(ord, self.unsettled), "\ue000")
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        if text.isascii() or self.unsettled.isdisjoint(text):
            return SPLIT.findall(text)
        return [text[m.start() : m.end()] for m in SPLIT.finditer(text.translate(self.no_letters))]

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._encode_slice, text_slices(text))) if text else b""

    def _encode_slice(self, text: str) -> bytes:
        parts = self.split(text)
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        found = list(map(self.known.get, parts))
        new = {part for part, ids in zip(parts, found) if ids is None}
        if new:
            fresh = {part: array("I", self.model.encode(spell(part.encode()))).tobytes() for part in new}
            found = [fresh[part] if ids is None else ids for part, ids in zip(parts, found)]
            self.known.update((part, ids) for part, ids in fresh.items() if len(part) <= CACHED_LETTERS)
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def load_coder(path: str) -> BytePairCoder:
    """The coder of this worker process, kept between tasks."""
    return BytePairCoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` of every whole text; a null or empty text has no ids (empty binary, never null)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(vocabulary)
        rows = ((doc, coder.encode(text.as_py())) for b in batches for doc, text in zip(b.column(0).to_pylist(), b.column(1)))
        return sized_batches(rows, pa.schema([("id", pa.int64()), ("ids", pa.binary())]))

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, "id long, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(id, ids, decoded)``: the bytes that each row's ``ids`` stand for; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(vocabulary)
        pairs = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1)))
        rows = ((doc, ids := code.as_py() or b"", coder.decode(ids)) for doc, code in pairs)
        return sized_batches(rows, pa.schema([("id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())]))

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids binary, decoded binary")


def coded_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    path = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode_texts(encode_texts(docs, path), path).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

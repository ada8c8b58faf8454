"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer

# How many words a worker keeps, about 150 bytes each, and how long they may be. Longer words are encoded each time.
CACHED_WORDS = 1_000_000
CACHED_LETTERS = 64
SLICE = 1 << 20
# Python counts these as white space, the tokenizers library does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACED_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Punctuation that every tokenizer known here splits off the letters before it.
MARKS = ".,;:!?%#$&*|"
WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _word_cutter(path: str) -> Callable[[str], list[str]] | None:
    """How to cut a text into parts whose ids do not depend on each other, or None if that is unknown.

    Byte-level splitting keeps a space with the word after it; a leading split that removes what
    lies between words drops white space altogether.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    rule = settings["pre_tokenizer"] or {}
    first = (rule.get("pretokenizers") or [rule])[0]
    if first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space"):
        return SPACED_WORDS.findall
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert"):
        steps = (settings["normalizer"] or {}).get("normalizers", [])
        return _lower_words if {"type": "Lowercase"} in steps else str.split
    return None


def _lower_words(text: str) -> list[str]:
    """Words in lower case where that keeps their ids, so that capitals share a cache entry.

    Tokenizers compose letters and marks before they lower-case them. A capital and a mark that
    compose only in lower case must stay as they are, and sigma's lower case depends on its place.
    """
    if "Σ" in text:
        return text.split()
    lower = text.lower()
    if lower.isascii() or is_normalized("NFC", lower):
        return lower.split()
    return [low if is_normalized("NFC", low := word.lower()) else word for word in text.split()]


def text_slices(text: str) -> Iterator[str]:
    """Parts of a long text, cut before a single space between words, where no token can cross."""
    at = 0
    while len(text) - at > SLICE:
        border = WORD_BORDER.search(text, at + SLICE)
        if border is None:
            break
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizers library does.

    No special tokens are added, and their strings inside a text are ordinary text.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cut = _word_cutter(path)
        self.words: dict[str, bytes] = {}

    def _encode_all(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.cut is None or SEPARATORS.search(text):
            return self._encode_all([text])[0]
        return b"".join(map(self._encode_slice, text_slices(text)))

    def _encode_slice(self, text: str) -> bytes:
        words = self.cut(text)
        known = self.words
        if len(known) > self.cached_words:
            known.clear()
        found = list(map(known.get, words))
        gaps = [at for at, ids in enumerate(found) if ids is None]
        if gaps:
            new = {words[at] for at in gaps}
            self._learn(new)
            for at in gaps:
                found[at] = known[words[at]]
            for word in new:
                if len(word) > CACHED_LETTERS:
                    self._forget(word)
        return b"".join(found)

    def _learn(self, new: set[str]) -> None:
        """Adds ``new`` words to the cache; marks after a word are encoded apart from it."""
        known = self.words
        missing, marked = set(), []
        for word in new:
            core = word.rstrip(MARKS)
            if len(core) == len(word) or not core[-1:].isalpha():
                missing.add(word)
                continue
            marks = word[len(core) :]
            marked.append((word, core, marks))
            missing.update(part for part in (core, marks) if part not in known)
        parts = list(missing)
        known.update(zip(parts, self._encode_all(parts)))
        known.update((word, known[core] + known[marks]) for word, core, marks in marked)

    def _forget(self, word: str) -> None:
        core = word.rstrip(MARKS)
        for part in (word, core, word[len(core) :]):
            self.words.pop(part, None)


@lru_cache(maxsize=2)
def load_encoder(path: str, cached_words: int = CACHED_WORDS) -> Encoder:
    """The encoder of this worker process, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path, cached_words)

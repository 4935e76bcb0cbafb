"""Token ids of whole texts, with the ids of frequent words remembered."""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np

#: Words whose ids are remembered at once; beyond it, the memory starts anew.
REMEMBERED_WORDS = 800_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)" r"([!-/:-@\[-`{-~]*)")
#: Python splits at these, the tokenizer doesn't.
_NO_SPACES = re.compile("[\x1c-\x1f]")


class WordEncoder(dict):
    """Encodes texts with a vocabulary file whose tokens never reach across white space.

    The ids are those of the tokenizer over the whole text without added special
    tokens. The mapping holds each word's ids as bytes and learns words as they
    come: those of Latin letters, with punctuation after them, go straight
    to the vocabulary's merge rules, all others through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if [piece for piece, _ in split("ab.")] != ["ab", "."] or self._tokenizer.normalizer.normalize_str("Éa") != "éa":
            raise ValueError(f"{path} doesn't lower-case texts or doesn't part words from punctuation")
        letters = [chr(c) for c in range(256) if re.match(f"[{_LETTERS}]", chr(c))]
        self._spelling = {ord(c): split(c.lower())[0][0] for c in letters}
        self._marks = functools.lru_cache(10_000)(self._any_ids)

    def _any_ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(word):
            tokens = self._merge(plain[1].translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes() + self._marks(plain[2])
        else:
            ids = self._any_ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if _NO_SPACES.search(text):
            return np.frombuffer(self._any_ids(text), "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")

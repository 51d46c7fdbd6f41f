"""Token ids of many texts, from a tokenizer file that treats words one by one.

A tokenizer that splits at white space gives each word the same ids wherever it
stands, so words are looked up in a table that grows as new ones come and starts
afresh when it is full. New words of plain Latin letters are cut with the file's
own pattern and go straight to its merge rules; any other word, and every text
for another kind of file, takes the tokenizer's full way.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Python's split() takes these for white space, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
MOST_ENTRIES = 600_000


class Table(dict):
    """Token ids by word, as packed 16-bit numbers; finds those it lacks and forgets all when full."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_ENTRIES:
            self.clear()
        found = self[word] = self.find(word)
        return found


class WordTokenizer:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        steps = [s["type"] for s in (parts.get("normalizer") or {}).get("normalizers", [])]
        splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                        and splits[0]["invert"] and splits[0]["behavior"] == "Removed"
                        and parts["post_processor"] is None and self.tokenizer.get_vocab_size() <= 1 << 16)
        if self.by_word:
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
            level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}
            self.merge = self.tokenizer.model.tokenize
            self.lower_words, self.other_words = Table(self._lower_word), Table(self._any_word)
            self.parts = Table(self._part)

    def encode(self, text: str) -> np.ndarray:
        """The ids without any that mark the start or the end."""
        if not self.by_word or any(c in text for c in SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        table = self.other_words
        if "<|" not in text and _is_latin(text):  # no special token, and lower case is the same for both
            text, table = text.lower(), self.lower_words
        return np.frombuffer(b"".join(map(table.__getitem__, text.split())), dtype=np.uint16).astype(np.uint32)

    def _any_word(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=np.uint16).tobytes()

    def _lower_word(self, word: str) -> bytes:
        if word.isalpha():
            return self.parts[word]
        if word[:-1].isalpha() and word[-1] in ".,":
            return self.parts[word[:-1]] + self.parts[word[-1]]
        if not word.isprintable():
            return self._any_word(word)
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(word)))

    def _part(self, part: str) -> bytes:
        tokens = self.merge(part if part.isascii() else part.translate(self.letters))
        return b"".join([t.id.to_bytes(2, "little") for t in tokens])


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(path)

"""Token ids of whole texts, with a cache of word encodings.

The vocabulary splits lower-cased text into words before it merges characters,
so a word's ids do not depend on its neighbours. Most words of a corpus recur:
they are encoded once per worker and then looked up. A text with any character
for which the split or the case folding could differ between libraries goes
through the tokenizer itself, whole.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable

import numpy as np

# Scripts for which Python's lower() and the patterns below agree with the tokenizer's.
PLAIN = [chr(c) for c in range(0x250) if unicodedata.category(chr(c))[0] in "LNPSZ" and chr(c) != "İ"]
LETTERS = "".join(c for c in PLAIN if unicodedata.category(c)[0] == "L")
NUMBERS = "".join(c for c in PLAIN if unicodedata.category(c)[0] == "N")
UNUSUAL = re.compile(f"[^\\n\\t{re.escape(''.join(PLAIN))}]")
CONTROL = re.compile(r"[\x00-\x08\x0b-\x1f\x7f]|<\|")
WORDS = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'s|'t|'re|'ve|'m|'ll|'d|[^\\s{LETTERS}{NUMBERS}]+")


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``; remembers the ids of about ``cache_words`` words."""

    def __init__(self, path: str, cache_words: int = 600_000):
        # Tasks already use every core: threads inside the tokenizer would only add to them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        self.cache_words = cache_words
        self.parts: dict[str, bytes] = {}  # between white space: words with their punctuation

    def _learn(self, parts: list[str]) -> None:
        known = self.parts
        mixed = {part: WORDS.findall(part) for part in parts if not part.isalpha()}
        single = [part for part in parts if part not in mixed]
        new = [*single, *{w for words in mixed.values() for w in words if w not in known}.difference(single)]
        for first in range(0, len(new), 500):
            some = new[first : first + 500]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            data, begin = ids.tobytes(), 0
            for word, end in zip(some, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), strict=True):
                known[word] = data[begin:end]
                begin = end
        for part, words in mixed.items():
            known[part] = b"".join([known[w] for w in words])

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null texts have none.

        New words are learned for all texts at once.
        """
        encoded: list[bytes | list[str]] = []
        for text in (text or "" for text in texts):
            if not text.isascii() and UNUSUAL.search(text) or CONTROL.search(text):
                encoded.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
            else:
                encoded.append(text.lower().split())
        if len(self.parts) > self.cache_words:
            self.parts.clear()
        used = set().union(*(parts for parts in encoded if isinstance(parts, list)))
        new = used.difference(self.parts)
        if new:
            self._learn(list(new))
        find = self.parts.__getitem__
        return [b"".join(map(find, parts)) if isinstance(parts, list) else parts for parts in encoded]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]

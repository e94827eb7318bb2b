"""Token ids of many texts with a public tokenizer, one distinct word at a time.

For a tokenizer that drops white space, the ids of a text are the ids of its
words in order. A corpus repeats its words, so each distinct word goes through
the library once per worker and is then looked up. Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

# Characters that normalisation treats one at a time, white space among them; all other texts go through whole.
SIMPLE = re.compile("[\t\n\r -~\xa1-įı-ɏ]*").fullmatch
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+").findall
# The rule by which a tokenizer file splits texts when PIECES does the same.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MOST_CACHED = 700_000  # words, and pieces of words, that a worker keeps: about 150 MB
_encoders: dict[str, "TextEncoder"] = {}


def splits_words(library: Tokenizer) -> bool:
    """True for a tokenizer that lower-cases texts and encodes each of their words by itself, as SPLIT_RULE has it."""
    rules = json.loads(library.to_str())
    normal = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
    split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    return normal == ["NFC", "Replace", "Lowercase"] and split.get("pattern") == {"Regex": SPLIT_RULE} and split.get("behavior") == "Removed"


class _Words(dict):
    """Ids by word or piece of a word; one that isn't there is encoded."""

    def __init__(self, library: Tokenizer):
        super().__init__()
        self.tokenize = library.model.tokenize
        self.spell = library.pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if lower.isalpha() or len(pieces := PIECES(lower)) == 1:
            found = self.tokenize(lower if lower.isascii() else self.spell(lower)[0][0])
            ids = array("I", [token.id for token in found]).tobytes()
        else:
            ids = b"".join([self[piece] for piece in pieces])
        if len(self) >= MOST_CACHED:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts as little-endian unsigned 32-bit ids, the same as the library's."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.words = _Words(self.library) if splits_words(self.library) else None

    def encode(self, text: str) -> bytes:
        if self.words is None or "<|" in text or not SIMPLE(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.split()))


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for the tokenizer file ``path``, made once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]

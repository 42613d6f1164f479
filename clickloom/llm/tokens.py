"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable

from tokenizers import Tokenizer, pre_tokenizers

# Characters that end a word for str.split but not for the tokenizer's
# white-space pattern; texts holding one are encoded in one piece.
_SPLIT_DIFFERS = re.compile("[\x1c-\x1f\x85]")
_MARKS = ".,;:!?"
_MAX_WORDS = 200_000


class _Words(dict):
    """Ids of lower-case words; a missing one is encoded. A full table starts anew."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= _MAX_WORDS:
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes text with a tokenizer that lower-cases it and whose tokens never cross white space.

    ``encode`` returns the ids as little-endian unsigned 32-bit integers.
    Words are looked up in a table of at most ``_MAX_WORDS`` entries. A new
    word made of letters goes straight to the vocabulary model; any other
    word goes through the whole tokenizer."""

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        self._model = self._whole.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._words = _Words(self._encode_word)

    def encode(self, text: str) -> bytes:
        letters = text if text.isascii() else unicodedata.normalize("NFC", text)
        # The small form of a sigma depends on its neighbours, and small letters may compose anew.
        letters = letters.lower()
        if _SPLIT_DIFFERS.search(text) or "Σ" in text or not (letters.isascii() or unicodedata.is_normalized("NFC", letters)):
            return self._encode_whole(text)
        return b"".join(map(self._words.__getitem__, letters.split()))

    def _encode_whole(self, text: str) -> bytes:
        ids = self._whole.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():
            letters = word if word.isascii() else self._bytes.pre_tokenize_str(word)[0][0]
            ids = [token.id for token in self._model.tokenize(letters)]
            return struct.pack(f"<{len(ids)}I", *ids)
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem.isalpha():
            return self._words[stem] + self._words[word[len(stem) :]]
        return self._encode_whole(word)

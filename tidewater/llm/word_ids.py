"""Token ids of texts under a word-level BPE tokenizer file, with remembered words."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

from tidewater.llm.byte_bpe import CACHE_WORDS, byte_characters

#: The tokenizer's split of lower-case Latin-1 text: contractions, letters, single digits, marks.
_LATIN_PARTS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼½¾]+")


#: Longer words, rare and large, are encoded each time.
LONGEST_KEPT = 64


class _Remembered(dict):
    """Ids by word; a word not seen before is encoded when it is asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


class WordIds:
    """Encodes texts by a tokenizer whose words do not depend on their neighbours.

    It lower-cases, drops white space and never joins characters across it, so a
    text's ids are those of its words in order. ``spec`` is the tokenizer file's text.
    """

    def __init__(self, spec: str):
        self.spec = spec
        self._tokenizer: Tokenizer | None = None

    def __getstate__(self) -> str:
        return self.spec

    def __setstate__(self, spec: str) -> None:
        self.__init__(spec)

    def _word(self, word: str) -> bytes:
        lowered = word.lower()
        if lowered.isascii() and lowered.isalpha():
            return self._part(lowered)
        # Special tokens may stand in a text; the library finds them.
        if not word.isprintable() or max(lowered, default="") > "ÿ" or "<|" in word:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            return array("I", ids).tobytes()
        return b"".join(map(self._parts.__getitem__, _LATIN_PARTS.findall(lowered)))

    def _part(self, part: str) -> bytes:
        if len(self._parts) >= CACHE_WORDS:
            self._parts.clear()
        if not part.isascii():
            part = part.encode("utf-8").decode("latin-1").translate(self._shown)
        return array("I", [t.id for t in self._model.tokenize(part)]).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text as unsigned little-endian 32-bit numbers."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.spec)
            self._model = self._tokenizer.model
            self._shown = dict(enumerate(byte_characters()))
            self._parts = _Remembered(self._part)
            self._words = _Remembered(self._word)
        ids = b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self._words) > CACHE_WORDS:
            self._words.clear()
        return ids

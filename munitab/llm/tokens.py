"""Token ids of whole texts, encoded once per distinct word instead of once per word."""

from __future__ import annotations

import os
import re
from array import array
from string import punctuation

ID_BYTES = 4
# Characters encoded at a time: a slice's words and ids take many times its size.
ENCODED_CHARS = 1_000_000
_CUT = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python counts these four as white space, the tokenizers' patterns do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# A word of Latin letters, which the tokenizers' patterns part only from signs after it.  The
# capital dotted I is left out, since it becomes two characters in lower case.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
# Byte-level vocabularies write bytes that do not print as letters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {b: chr(0x100 + i) for i, b in enumerate(_HIDDEN)}
_BLANK = _BYTE_LETTERS[ord(" ")]


class WordEncoder(dict):
    """Encodes texts to the ids a tokenizer file gives, as little-endian uint32 bytes.

    Byte-pair merges never cross white space in the supported tokenizers, so a
    text's ids are its words' ids in a row.  This is the table of words met so
    far; only a new word reaches the tokenizer, one of Latin letters straight at
    its merges.  ``keeps_space`` says whether the tokenizer turns white space
    into ids (byte-level BPE: a word then carries the blank before it) or drops
    it (BPE with word ends).  Special-token strings inside a text are ordinary
    text.  The table stops growing at ``max_words`` entries; later new words are
    encoded each time.
    """

    def __init__(self, path: str, keeps_space: bool, max_words: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.keeps_space = keeps_space
        self.max_words = max_words

    def _words(self, text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return [text]
        return _CUT.findall(text) if self.keeps_space else text.split()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if not _LETTERS.fullmatch(letters):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif len(letters) < len(word):
            ids = self[letters] + self[word[len(letters):]]
        else:
            if not self.keeps_space:
                letters = letters.lower()
            if letters.isascii():
                letters = letters.replace(" ", _BLANK)
            else:
                letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [t.id for t in self.merge(letters)]).tobytes()
        if len(self) < self.max_words:
            self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids in a row; null and empty texts have none."""
        return [b"".join(map(self.__getitem__, self._words(t))) if t else b"" for t in texts]


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

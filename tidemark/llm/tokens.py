"""Encode texts with a byte-level BPE tokenizer, remembering the ids of recurring words.

The tokenizer never joins characters across a space that follows a non-space, nor across
the end of a run of letters before plain punctuation. Texts are cut there, each distinct
piece is encoded once by the tokenizers library and looked up afterwards. The ids equal
those of encoding the whole text. Texts that hold the name of an added token, such as
<|endoftext|>, are encoded whole, so that it gives that token's id as the library has it.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

END_OF_TEXT = 0
#: Words remembered in each Python process, about 200 bytes each.
REMEMBERED_WORDS = 200_000

_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_STARTS_WITH_SPACE = re.compile(rf"\n?[{_SPACE}]|\n?$")
_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|*%$&#]*)")

#: Byte-level vocabularies write each byte as a visible character: those that are visible
#: in Latin-1 as themselves, the others from code point 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _written(text: str) -> str:
    return text.encode().decode("latin-1").translate(_WRITTEN)


class _Unusual(Exception):
    """White space that must be seen together with its neighbours."""


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit integers) by word.

    A word stands for itself with a space before it; one that begins with a newline has none.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.marks = cache(self.plain)  # line ends and the punctuation behind words

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if _STARTS_WITH_SPACE.match(word, word[:1] == "\n"):
            raise _Unusual
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        parts = _WORD.fullmatch(word)
        if parts:
            newline, letters, marks = parts.groups()
            written = letters if newline else f" {letters}"
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(_written(written))])
            found = (self.marks(newline) if newline else b"") + found + (self.marks(marks) if marks else b"")
        else:
            found = self.plain(word if word[0] == "\n" else f" {word}")
        self[word] = found
        return found


class Encoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for a null."""
        if not text:
            return b""
        if any(name in text for name in self.added):
            return self.words.plain(text)
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if first:
                return self.words.plain(first) + b"".join(map(self.words.__getitem__, words))
        except _Unusual:
            pass
        return b"".join(map(self.words.plain, _PIECE.findall(text)))


@cache
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of a tokenizer file's content, one in each Python process."""
    return Encoder(tokenizer_json)


def tokenizer_content(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

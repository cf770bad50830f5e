"""Token ids of whole texts by a stored tokenizer definition.

Words repeat, so a text is cut where no token can cross and each piece is
encoded by the tokenizers library once per worker, then remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A space before another character starts a token (or is dropped), whatever
# stands before it.  A run of white space is left whole but for its last space.
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")


class TokenEncoder(dict):
    """Encoded pieces by text, each piece being preceded by a space.

    Ids are unsigned and little-endian, two bytes wide if the vocabulary
    allows.  Pieces of more than 40 characters, or beyond ``limit`` pieces, are
    encoded anew each time.
    """

    def __init__(self, definition: str, limit: int = 700_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model, self.limit = self.tokenizer.model, limit
        spaced, plain = (self.tokenizer.encode(w, add_special_tokens=False).tokens for w in (" a", "a"))
        # How the model is given a word of ASCII letters that follows a space.
        self.keeps_space = spaced != plain
        self.lead = spaced[0].removesuffix("a") if self.keeps_space else ""
        self.lowers = self._ids("A") == self._ids("a")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        found = self.model.tokenize(self.lead + (word.lower() if self.lowers else word))
        return np.array([token.id for token in found], self.dtype).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and piece.isascii():
            ids = self._word(piece)
        elif piece[-1:] in (".", ",") and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self._ids(piece[-1])
        else:
            ids = self._ids(" " + piece)
        if len(piece) <= 40 and len(self) < self.limit:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without special tokens; none for null."""
        if not text:
            return np.empty(0, self.dtype)
        if not self.keeps_space:
            text = text.replace("\n", " ")
            pieces = text.split(" ")
        elif OTHER_SPACE.search(text):
            pieces = SPACE_BEFORE_WORD.split(text)
        else:
            pieces = text.split(" ")
        first = self._ids(pieces[0])
        return np.frombuffer(first + b"".join([self[piece] for piece in pieces[1:]]), self.dtype)


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """The encoder of a tokenizer's JSON definition, one per worker."""
    return TokenEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON file as text, to be sent along with tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()

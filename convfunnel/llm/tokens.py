"""Token ids of whole texts, fast on natural language.

The tokenizers cut a text at white space and between letters and punctuation
before anything else, so equal pieces between such places always get equal ids.
Each Python worker keeps the ids of the pieces it has met; only new pieces reach
the tokenizer.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: White space as Unicode defines it; letters of the Latin blocks, but for the one whose lower case isn't a letter alone; ASCII without letters.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = r"A-Za-zÀ-ÖØ-öø-įı-ɏ"
_OTHER = r"\x00-@\[-`{-\x7f"
#: Letters that end before ASCII of another kind, else a run without white space,
#: each with one space before it; else white space up to there.
_PIECE = re.compile(
    f" ?[{_LETTER}]+(?![^{_OTHER}{_SPACE}])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_WORD = re.compile(f" ?[{_LETTER}]+")
#: White space that reaches over two single spaces; the tokenizer looks at it as a whole.
_WIDE_GAP = re.compile(f"(?:^| )[{_SPACE}]* (?:[{_SPACE}]|\\Z)")
#: Pieces, and as many words, that a worker keeps at most (about 400 MB), and the longest worth keeping, in characters.
KEPT, KEPT_LENGTH = 1_000_000, 64


class Kept(dict):
    """Computes missing entries and keeps about the latest ones, between half of ``most`` and all."""

    def __init__(self, compute, most: int):
        super().__init__()
        self._compute, self._most, self._older = compute, max(1, most // 2), {}

    def __missing__(self, text: str) -> bytes:
        out = self._older.get(text)
        if out is None:
            out = self._compute(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= self._most:
                self._older = dict(self)
                self.clear()
            self[text] = out
        return out


class TextEncoder:
    """Encodes whole texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, kept: int = KEPT):
        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = re.compile("|".join(re.escape(t.content) for t in added), re.IGNORECASE) if added else None
        self._model = self._tokenizer.model
        #: How the model spells each letter, and a space before a word.
        self._letters = {c: self._spelled(chr(c)) for c in range(0x250) if _WORD.fullmatch(chr(c))}
        self._letters[0x20] = self._spelled(" a")[:-1]
        self._pieces = Kept(self._piece, kept)
        #: What stands between two single spaces, with the first of them.
        self._after_space = Kept(self._word, kept)

    def _spelled(self, text: str) -> str:
        """What the model gets for a text of one piece."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][0]

    def _letters_only(self, text: str) -> bytes:
        """The ids of a word of Latin letters, which goes to the model without the steps before it."""
        ids = [t.id for t in self._model.tokenize(text.translate(self._letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, text: str) -> bytes:
        return self._letters_only(text) if _WORD.fullmatch(text) else self._whole(text)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, text: str) -> bytes:
        text = " " + text
        return self._letters_only(text) if _WORD.fullmatch(text) else self._by_piece(text)

    def _by_piece(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as the tokenizer gives them; a null text has none.

        The tokenizer looks for its special tokens before it cuts a text, so a text
        that spells one is encoded as a whole.
        """
        if not text:
            return b""
        if "<" in text and self._special and self._special.search(text):
            return self._whole(text)
        if _WIDE_GAP.search(text):
            return self._by_piece(text)
        first, *rest = text.split(" ")
        return self._by_piece(first) + b"".join(map(self._after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str, kept: int = KEPT) -> TextEncoder:
    """The worker's encoder for a tokenizer file; fewer pieces kept need less memory and more time."""
    return TextEncoder(path, kept)

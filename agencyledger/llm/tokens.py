"""Tokenizing documents with a memory of words seen before.

Both splitters supported here break a text before the white space between two
words, and between a letter or digit and the punctuation that ends a word, so
a text's ids are those of these pieces in a row.  Each Python worker keeps the
ids of the pieces it has met; only new ones go through the merges.  The memory
has two generations: when the young one is full it becomes the old one, and
pieces met again return to the young one, so rare words are forgotten and
common ones never are.

Vocabularies with word ends ignore white space and capitals, so their texts are
only split at white space, and a word is merged once however it is written.
"""

from __future__ import annotations

import os
import re
from array import array

# A line feed before a word, a word before the marks that end it, anything else with the blanks
# before it, or blanks at the end of the text.
_PIECE = re.compile(r"""\n(?=[^\W_])|[ \n]*+[^\W_]++(?=[!-&(-;=?@\[-^`{}~]++(?:[ \n]|\Z))|[ \n]*+[^ \n]++|[ \n]++""")
# White space other than a blank or a line feed, which may join onto either.
_OTHER_SPACE = re.compile(r"[^\S \n]")
# Control characters that Python, but no tokenizer, takes for white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# A word and the marks that end it.
_MARKED = re.compile(r"([^\W_]++)([!-&(-;=?@\[-^`{}~]++)")
# Plain words, which no splitter or normalizer of these tokenizers takes apart.
_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_GENERATION = 400_000
_LONGEST = 64

_open: dict[str, "WordTokenizer"] = {}


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for every byte.

    Bytes that are visible characters in Latin-1 stand for themselves, the
    others for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(others)}


_LETTERS = byte_letters()


class WordTokenizer(dict):
    """Ids of whole texts, as little-endian integers of ``dtype``.

    As a dictionary, it holds the young generation of pieces and their ids.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype, self.code = ("<u2", "H") if small else ("<u4", "I")
        # Vocabularies with word ends have no blanks and no capitals.
        self.bare = bool(self.tokenizer.model.end_of_word_suffix)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.old: dict[str, bytes] = {}

    def _new_ids(self, piece: str) -> bytes:
        if _PLAIN.fullmatch(piece):
            word = piece.lstrip().lower() if self.bare else piece
            ids = [token.id for token in self.merges(word.encode().decode("latin-1").translate(_LETTERS))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            marked = self.bare and _MARKED.fullmatch(piece)
            ids = self[marked[1]] + self[marked[2]] if marked else self._new_ids(piece)
        # Very long words are rare and not worth remembering.
        if len(piece) <= _LONGEST:
            self[piece] = ids
        return ids

    def _small_letters(self, text: str) -> str:
        """``text`` in small letters where that surely keeps its ids.

        Beyond Latin-1 a small letter may join an accent that its capital does not.
        """
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return text
        small = text.lower()
        return text if any(token in small for token in self.added) else small

    def _pieces(self, text: str) -> list[str]:
        if self.bare:
            return [text] if any(c in text for c in _SEPARATORS) else self._small_letters(text).split()
        return [text] if _OTHER_SPACE.search(text) else _PIECE.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to those of encoding it as a whole."""
        if len(self) > _GENERATION:
            self.old = dict(self)
            self.clear()
        return [b"".join(map(self.__getitem__, self._pieces(t))) for t in texts]


def open_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]

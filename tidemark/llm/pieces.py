"""Cutting text where tokenizers never join, and remembering what each distinct piece becomes.

Natural text repeats its words, so a tokenizer needs to run only once for every distinct
piece a worker meets. Byte-level vocabularies keep white space, but their split pattern has
no alternative that goes on from a visible character to white space, and it never looks
back, so the text before and after such a place is split independently.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, filterfalse

_RUN_OF_BLANKS = re.compile(r"\s[ \n]")
_BLANKS_THEN_WORD = re.compile(r"\s*\S+|\s+")


def spaced_pieces(text: str) -> list[str]:
    """Pieces that join to ``text``, each with the white space before its word."""
    return _BLANKS_THEN_WORD.findall(text)


def split_spaced(text: str) -> tuple[str, list[str]]:
    """The first piece and the others, with the one blank before each of the others left out.

    A piece that follows a line break keeps the break as its first character. Texts with
    runs of white space can't be written so; they come back with all but the first piece empty.
    """
    if _RUN_OF_BLANKS.search(text):
        return text, []
    first, *rest = text.replace("\n", " \n").split(" ")
    return first, rest


def restore_blank(piece: str) -> str:
    """The text a piece from :func:`split_spaced` stands for."""
    return piece if piece.startswith("\n") else " " + piece


class PieceTable(dict):
    """What ``make`` returns for each distinct piece, computed in batches.

    ``limit`` bounds the memory: a table about to outgrow it is emptied first. That costs
    time when pieces return later; results don't depend on it.
    """

    def __init__(self, make: Callable[[Sequence[str]], Iterable], limit: int = 1_200_000):
        super().__init__()
        self.make, self.limit = make, limit

    def learn(self, texts: Sequence[Sequence[str]]) -> None:
        """Make sure that every piece of these texts is in the table."""
        new = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        if self and len(self) + len(new) > self.limit:
            self.clear()
            new = set(chain.from_iterable(texts))
        if new:
            new = list(new)
            self.update(zip(new, self.make(new), strict=True))

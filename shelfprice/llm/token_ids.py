"""Token ids of whole texts, with each distinct text piece encoded once per worker.

A text is cut where white space follows a character that is not white space.
No token of a pre-tokenized BPE vocabulary spans such a place, so the ids of the
pieces, one after the other, are the ids of the text. Words repeat, so most
pieces are looked up instead of encoded.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

# Pieces kept per worker; further ones are encoded anew each time.
KEPT_PIECES = 1 << 20
LONGEST_KEPT = 64

_PIECES = re.compile(r"\s*\S+|\s+").findall
# Characters that Python takes for white space and the vocabularies' patterns do not.
_SEPARATORS = re.compile("[\x1c-\x1f]").search


def default_vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceTable(dict):
    """Text piece -> value made from its token ids, filled on first use."""

    def __init__(self, path: str, value):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.value = value
        self._starts = {t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()}
        drops_space = not self.tokenizer.encode(" \n", add_special_tokens=False).ids
        self._split = str.split if drops_space else _PIECES

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, piece: str):
        found = self.value(self.encode(piece))
        if len(self) < KEPT_PIECES and len(piece) <= LONGEST_KEPT:
            self[piece] = found
        return found

    def pieces(self, text: str) -> list[str]:
        """The text's pieces; one piece where cutting could change the ids."""
        if _SEPARATORS(text) or any(s in text for s in self._starts):
            return [text] if text else []
        return self._split(text)


_TABLES: dict[tuple[str, str], PieceTable] = {}


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return array("I", ids).tobytes()


def piece_table(path: str, kind: str) -> PieceTable:
    """This worker's table for a vocabulary: ``kind`` is ``ids`` or ``counts``."""
    if (path, kind) not in _TABLES:
        _TABLES[path, kind] = PieceTable(path, id_bytes if kind == "ids" else len)
    return _TABLES[path, kind]


def text_id_bytes(table: PieceTable, text: str | None) -> bytes:
    """The ids of a whole text as bytes (none for a null text)."""
    return b"".join(map(table.__getitem__, table.pieces(text or "")))

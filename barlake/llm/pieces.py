"""Encode whole texts by their distinct pieces between spaces.

Most pieces of a corpus recur, so a worker encodes each one once and composes the
ids of its texts in Arrow and numpy. Punctuation that ends a word is a piece of its
own, and A to Z count as lower case. This gives the ids of the whole text for any
lower-casing tokenizer that separates letters from other characters and never
joins characters across a space or line end. Texts that hold one of its special
tokens are cut at spaces only. All other characters stay in the pieces, white space
among them, so it is for the tokenizer to tell what they are.

Once `limit` characters of pieces are kept, later ones are kept for one call only,
which bounds memory and changes no id: the pieces met first are the frequent ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A letter and, up to the end, ASCII punctuation but for the apostrophe. Only letters count that remain one
#: letter when they are normalised and lower-cased, which others may not: Latin ones but for the dotted capital I,
#: and plain Greek and Cyrillic ones.
LETTER = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{1BF}\x{3B1}-\x{3C9}\x{410}-\x{44F}]"
TAIL = rf"({LETTER})([!-&(-/:-@\[-`{{-~]+)$"


class PieceTable:
    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: Iterable[str] = (), limit: int = 6_000_000):
        self.encode, self.special, self.limit, self.size = encode, list(special), limit, 0
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text begins, with the end of the last."""
        texts = pc.replace_substring(texts.fill_null(""), "\n", " ")
        plain = not any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self.special)
        words = pc.split_pattern(pc.ascii_lower(texts) if plain else texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        pieces = pc.split_pattern(pc.replace_substring_regex(distinct, TAIL, r"\1 \2") if plain else distinct, " ")
        ids, ends = self._ids(pieces.flatten().to_pylist())
        ids, ends = _gather(ids, ends[pieces.offsets.to_numpy()], coded.indices.to_numpy())
        return ids, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new = list(dict.fromkeys(p for p in pieces if p not in self.places))
        kept = self.ids, self.ends
        if new:
            found = self.encode(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        out = _gather(self.ids, self.ends, np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces)))
        if self.size > self.limit:
            for piece in new:
                del self.places[piece]
            self.ids, self.ends = kept
        else:
            self.size += sum(map(len, new))
        return out


def _gather(ids: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `ids` at `places`, one after the other, and their ends; run k goes from ends[k] to ends[k + 1]."""
    begins = ends[places]
    lengths = ends[places + 1] - begins
    out = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.arange(out[-1]) + np.repeat(begins - out[:-1], lengths)], out

"""Byte-pair encoding and decoding by speculation and verification.

A word is first cut greedily into the longest tokens that match. Such a guess is
what merging would give exactly if every two neighbouring tokens are compatible:
if no merge across their border would have come before the merges that made
them. That is tested for all neighbours of a batch of words at once, in numpy, and
only words with an incompatible pair are merged step by step.

It reads the vocabulary files of the `tokenizers` library that hold a BPE model
with an end-of-word suffix, NFC and lower-casing, byte-level characters and no
decoder, and gives the same ids and text as that library.

Defined results: a null text is encoded as an empty one, to no ids and an empty
text. Repeated rows are encoded alike. Columns other than the id and the text are
left out, whatever their names.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm.held import held
from barlake.llm.pieces import PieceTable
from barlake.llm.words import slices

NEVER = np.iinfo(np.int64).max
NONE = (NEVER, -1)
SHORT = 100
#: Characters of pieces that a worker process keeps encoded; its memory grows with them, its ids do not depend on them.
KEPT = 2_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b if b in plain else next(moved)) for b in range(256)]


class Bpe:
    """A vocabulary with its merges, and the tables that tell whether two tokens may stand side by side."""

    def __init__(self, text: str):
        spec, self.library = json.loads(text), Tokenizer.from_str(text)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.bytes = {b: c for b, c in enumerate(byte_characters())}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        size = len(self.names)
        #: The two parts of each token, and the rank of the merge that made it; -1 for single characters.
        self.left, self.right, self.rank = (np.full(size, -1) for _ in range(3))
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merges.setdefault(pair, (rank, made))
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = *pair, rank
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        #: Tokens that merging their own characters gives back; no other can come out of any word.
        self.tokens = {t: i for t, i in self.ids.items() if self.merge(self.characters(t)) == [i]}
        self.longest = max(map(len, self.tokens))
        #: The length of the longest token that begins with each three characters.
        self.reach: dict[str, int] = {}
        for t in self.tokens:
            self.reach[t[:3]] = max(len(t), self.reach.get(t[:3], 0))

    def characters(self, word: str) -> list[int]:
        """Ids of a word's characters, the last of them with the end-of-word suffix if the word has it."""
        body = word.removesuffix(self.end) if word != self.end else word
        return [self.ids[c] for c in body[:-1]] + [self.ids[body[-1] + word[len(body) :]]]

    def merge(self, parts: list[int]) -> list[int]:
        """Merge neighbours in order of rank, then from left to right, until no merge applies."""
        n = len(parts)
        if n <= SHORT:
            return self.merge_short(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*self.merges[p], i, p) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in self.merges]
        queue = [(rank, i, made, pair) for rank, made, i, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (pair := (parts[a], parts[b])) in self.merges:
                    rank, made = self.merges[pair]
                    heapq.heappush(queue, (rank, a, made, pair))
        return [p for p in parts if p >= 0]

    def merge_short(self, parts: list[int]) -> list[int]:
        """The same for few parts, where searching a list is faster than keeping a queue."""
        get = self.merges.get
        found = [get(p, NONE) for p in zip(parts, parts[1:], strict=False)]
        while found and (best := min(found)) is not NONE:
            i = found.index(best)
            parts[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = get((parts[i - 1], parts[i]), NONE)
            if i < len(found):
                found[i] = get((parts[i], parts[i + 1]), NONE)
        return parts

    def guess(self, word: str) -> list[int]:
        """Cut a word, given without suffix, into the longest tokens from left to right."""
        out, at, n, tokens = [], 0, len(word), self.tokens
        while at < n:
            token = tokens.get(word[at:] + self.end) if n - at <= self.longest else None
            if token is not None:
                out.append(token)
                break
            end = min(n - 1, at + self.reach.get(word[at : at + 3], 2))
            while (token := tokens.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of tokens a and b, side by side, gives a and b again.

        The pieces at the border are the right ends of a and the left starts of
        b, at every stage of their making. Two of them merge if their merge
        ranks before those that take either into its own token; on a tie the
        one further left comes first.
        """
        good = np.ones(len(a), bool)
        left, left_until, rows = a, np.full(len(a), NEVER), np.arange(len(a))
        while len(rows):
            right, right_until, these = b[rows], np.full(len(rows), NEVER), np.arange(len(rows))
            while len(these):
                keys = left[these] * len(self.names) + right
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                rank = np.where(self.keys[at] == keys, self.ranks[at], NEVER)
                good[rows[these[(rank < left_until[these]) & (rank <= right_until) & (rank < NEVER)]]] = False
                deeper = (self.rank[right] >= 0) & good[rows[these]]
                right_until, right, these = self.rank[right][deeper], self.left[right][deeper], these[deeper]
            deeper = (self.rank[left] >= 0) & good[rows]
            left_until, left, rows = self.rank[left][deeper], self.right[left][deeper], rows[deeper]
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words of byte-level characters: guessed, verified together, and merged where the guess fails."""
        out = [self.guess(w) for w in words]
        lengths = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((i for x in out for i in x), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(out)), lengths)
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique(flat[:-1][inside] * len(self.names) + flat[1:][inside], return_inverse=True)
        good = self.compatible(pairs // len(self.names), pairs % len(self.names))
        for i in np.unique(owner[1:][inside][~good[which]]):
            out[i] = self.merge(self.characters(words[i] + self.end))
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of any texts; words that occur in several are encoded once."""
        split: list[list[str | int]] = []
        for piece in pieces:
            parts: list[str | int] = []
            for part in self.specials.split(piece) if any(s in piece for s in self.special) else [piece]:
                if part in self.special:
                    parts.append(self.special[part])
                elif part.isascii():
                    parts += [w.translate(self.bytes) for w in self.words.findall(part.lower())]
                else:
                    # What counts as a letter, and its lower case, depend on the library's version of Unicode.
                    parts += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
            split.append(parts)
        words = list({w for parts in split for w in parts if isinstance(w, str)})
        known = dict(zip(words, self.encode_words(words), strict=True))
        return [[i for p in parts for i in (known[p] if isinstance(p, str) else [p])] for parts in split]


def _table(text: str) -> tuple[PieceTable, pa.Array]:
    bpe = Bpe(text)
    return PieceTable(bpe.encode_pieces, bpe.special, KEPT), pa.array(bpe.names)


def encode(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """doc_id, the ids of each whole text, and with `decode` the text that these ids decode to.

    `vocabulary` is the path of the tokenizer's file where this runs; tasks get its content.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spread = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = held(_table, spread.value)
        for batch in slices(batches, size=1 << 20):
            ids, begins = table.encode_texts(batch.column("text"))
            ends, ids = pa.array(begins, pa.int32()), pa.array(ids)
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, ids)}
            if decode:
                columns["decoded"] = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(ids)), " ")
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_batches, "doc_id long, ids array<int>" + ", decoded string" * decode)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids and decoded."""
    return encode(docs, vocabulary, decode=True)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Counts and digests of encoded texts, to compare encoders without moving their ids."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary))

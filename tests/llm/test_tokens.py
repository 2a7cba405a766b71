"""Encoders against the tokenizers library, and packed files by exact round trips."""

import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barlake.llm import bpe, packing
from barlake.llm.pieces import PieceTable

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_pieces_give_the_ids_of_whole_texts(library):
    with open(VOCABULARY, encoding="utf-8") as file:
        model = bpe.Bpe(file.read())
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdeeethionéÀß's !.,12\t\n", k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["<|endoftext|>a", "X<|startoftext|>, Y.", "It's <b>BOLD</b>.", "ΑΣ ΑΣ", "e\u0301 E\u0301", "\u00a0x\x1cy", "a" * 3000, "the" * 500]
    for limit in (0, 10**6):
        ids, begins = PieceTable(model.encode_pieces, model.special, limit).encode_texts(pa.array(texts))
        for i, encoded in enumerate(library.encode_batch(texts, add_special_tokens=False)):
            assert ids[begins[i] : begins[i + 1]].tolist() == encoded.ids, ascii(texts[i])


def test_a_worker_stops_keeping_pieces_and_gives_the_same_ids(library):
    with open(VOCABULARY, encoding="utf-8") as file:
        table, _ = bpe._table(file.read())
    for begin in range(0, 40_000, 10_000):
        texts = ["the" * 30 + str(n) for n in range(begin, begin + 10_000)]
        ids, begins = table.encode_texts(pa.array(texts))
    assert len(table.places) == 30_000
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, begins[1:-1])] == expected


@pytest.mark.parametrize("form", ["{}", "{}.", "a{}!", "{}a1"])
def test_every_character_gives_the_ids_of_the_library(library, form):
    # All characters, and some of the many code points that have none.
    texts = [form.format(chr(c)) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co") or c % 64 == 0 and not 0xD800 <= c < 0xE000]
    with open(VOCABULARY, encoding="utf-8") as file:
        model = bpe.Bpe(file.read())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for encode in (model.encode_pieces, lambda pieces: [e.ids for e in library.encode_batch(pieces, add_special_tokens=False)]):
        ids, begins = PieceTable(encode, model.special).encode_texts(pa.array(texts))
        assert [t for t, a, b, e in zip(texts, begins, begins[1:], expected, strict=False) if ids[a:b].tolist() != e] == []


def test_encoding_and_decoding_of_odd_rows(odd_docs, library):
    rows = bpe.encode_and_decode(odd_docs, VOCABULARY).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    for r in rows:
        expected = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == expected and r.decoded == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("width", [1, 5, 11, 16, 17, 32])
def test_packing_is_exact_and_random_access(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 1001, dtype=np.uint32)
    packed = packing.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (packing.unpack(packed, width, 0, 1001) == ids).all()
    assert (packing.unpack(packed, width, 37, 612) == ids[37:612]).all()


def test_packed_files_hold_all_documents_in_order(spark, odd_docs, library, tmp_path):
    packing.write_packed(odd_docs, VOCABULARY, f"{tmp_path}/ids", end_id=1)
    rows = packing.read_packed(spark, f"{tmp_path}/ids", "n total", lambda ids: [len(ids), int(ids.sum())]).collect()
    expected, at = [], 0
    for r in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected.append((r.doc_id, at, len(ids), sum(ids)))
        at += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected

"""Words merged side by side against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regstats.llm import packing
from regstats.llm.byte_pairs import LONGEST, BytePairs, _two_tables


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_words(alphabet: str, n: int, longest: int = 20) -> list[str]:
    rng = random.Random(3)
    return sorted({"".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(n)})


def test_merges_are_those_of_the_library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    words = made_up_words("eeettaaoinshrdlu", 9000) + ["ab" * 31 + "c", "a" * LONGEST]
    ids, counts = BytePairs(tokenizer).merge(pa.array(words, pa.binary()))
    assert [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == [[t.id for t in tokenizer.model.tokenize(w)] for w in words]


def test_words_of_all_kinds(vocabulary):
    encoder = packing.WordEncoder(vocabulary)
    words = made_up_words("aeinstÉßçøΣİжЖ漢한́ᅡ'.,!<|>19_\t ", 6000, 9) + ["", "é" * 40, "ǅ" * 31, "<|endoftext|>", "x<|endoftext|>."]
    expected = [e.ids for e in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]
    got = encoder.encode(pa.array(words))
    assert [np.frombuffer(g, encoder.kind).tolist() for g in got.to_pylist()] == expected


def test_new_words_are_not_given_to_the_library_one_by_one(vocabulary):
    encoder, given = packing.WordEncoder(vocabulary), []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    words = made_up_words("etaoinshé", 5000)
    encoder.tokenizer = Watched(encoder.tokenizer)
    encoder.tokens(encoder.words(" ".join(f"{w.title()}, {w} {w}?!" for w in words) + " it's"))
    assert sorted(given) == ["", ",", "?!", "it's"]


def test_batches_are_cut_by_the_length_of_their_texts(monkeypatch):
    monkeypatch.setattr(packing, "TEXT_AT_ONCE", 100)
    texts = ["a" * 60, None, "b" * 60, "", "c" * 500, "d", "e" * 30]
    batch = pa.RecordBatch.from_pydict({"id": list(range(7)), "text": texts})
    parts = [p["text"].to_pylist() for p in packing.in_parts(batch, 1)]
    assert [t for p in parts for t in p] == texts and len(parts) > 2
    assert [p.num_rows for p in packing.in_parts(batch.slice(0, 0), 1)] == [0]


def test_no_texts_and_empty_ones(vocabulary):
    encoder = packing.WordEncoder(vocabulary)
    assert encoder.texts(pa.array([], pa.string()), 2).to_pylist() == []
    assert [np.frombuffer(t, encoder.kind).tolist() for t in encoder.texts(pa.array([None, "", " \n"]), 2).to_pylist()] == [[2]] * 3


def test_tables_grow_until_every_entry_has_a_place():
    entries = np.arange(1, 200, dtype=np.uint64) << np.uint64(24)
    tables = _two_tables(entries, 5)
    assert sorted(tables[tables != np.uint64((1 << 64) - 1)].tolist()) == entries.tolist()

"""Packed pieces put together again."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from regstats.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_every_id_lies_in_one_piece(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = [f"Topic{i % 9} it's {'word ' * (i * 13 % 700)} Éa b  c\x1cd <|endoftext|> {i}" for i in range(150)]
    texts += [None, "", "  \n ", "long " * 30000, texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist(), p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for i, text in enumerate(texts):
        expected, got = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], []
        for start, ids, total in sorted(documents[i]):
            assert (start, total) == (len(got), len(expected))
            got += ids
        assert got == expected, i
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= packing.SEQUENCE  # a power of two: no padding


def test_single_words_are_encoded_as_by_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    words = ["Étion,", "İstanbul", "ΣΑΣ", "e\u0301a", "ção.", "日本語", "it's", "ǅ", "x.", ".", "über", "Straße,", "a1b", "ªº", "ﬁn", "<|endoftext|>"]
    tokenizer, encoder = Tokenizer.from_file(vocabulary), packing.WordEncoder(vocabulary)
    for word in words:
        assert encoder.tokens(encoder.words(word)).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_ranking_is_that_of_bm25_over_all_words():
    rng = np.random.default_rng(4)
    texts = [rng.zipf(1.3, n) % 500 for n in rng.integers(1, 200, 90)]
    held = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=packing.WORDS) * 3
    counts = packing.WordCounts(held, 300, 120.0)
    index = packing.LexicalIndex(np.concatenate(texts), np.array([len(t) for t in texts]), counts)
    for seed in range(0, 90, 7):
        expected = []
        for text in texts:
            score = 0.0
            for word in set(texts[seed].tolist()) & set(text.tolist()):
                times, rarity = int((text == word).sum()), np.log(1 + (300 - held[word] + 0.5) / (held[word] + 0.5))
                score += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(text) / 120))
            expected.append(score)
        assert np.allclose(index.scores(seed), expected, rtol=1e-4)
        unused = rng.random(90) < 0.5
        near = index.neighbours(seed, unused)
        assert set(near) == {i for i in range(90) if unused[i] and expected[i] > 0}
        assert (np.diff(np.array(expected)[near]) <= 1e-3).all()


def test_related_documents_share_sequences(spark, vocabulary, monkeypatch):
    """Also when they come from different parts of a table that fills several shards."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 30_000)
    monkeypatch.setattr(packing, "TELLING_SHARE", 1)  # a subject here is most of a shard
    rows = [(i, " ".join(f"{'abcdefgh'[i % 8]}{'stuv'[k % 4]}{'klmnopq'[(i * k) % 7]}{'wxyz'[k * i % 3]}o" for k in range(1, 400))) for i in range(160)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), vocabulary).collect()
    together = defaultdict(set)
    for p in pieces:
        together[p["sequence_id"]].add(p["doc_id"])
    pairs = [(a % 8) == (b % 8) for held in together.values() for a, b in combinations(sorted(held), 2)]
    assert len({p["sequence_id"] >> 40 for p in pieces}) > 3
    assert sum(pairs) > len(pairs) / 2  # an eighth, if they were packed in any order


def test_empty_table(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0

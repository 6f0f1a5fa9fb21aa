"""Pieces against the SentencePiece library, and round trips under dropout."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from regstats.llm import sentencepiece_codec as S

TEXTS = ["Hello world", "  two  spaces ", "line\nbreak\n\n tab\t", "naïve café 日本語 🎉", " ", "\n", "a" * 500, "x \n y", "ends ", "\x00\x7f", "the theatre, thinking: 3.14!"]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def random_texts():
    rng = random.Random(6)
    return ["".join(rng.choice("abcdeinorst  é.,\n") for _ in range(rng.randint(1, 80))) for _ in range(300)]


def test_same_ids_as_the_library_without_dropout(model):
    from sentencepiece import SentencePieceProcessor

    library, codec = SentencePieceProcessor(model_file=model), S.PieceCodec(model)
    for text in [*TEXTS, *random_texts()]:
        assert codec.encode(text) == library.encode(text), text[:40]


def test_dropout_varies_and_decodes(model):
    codecs, raw = [S.PieceCodec(model, 0.3, seed) for seed in (0, 0, 1)], S.piece_bytes(model)
    texts = [*TEXTS, *random_texts(), "own ▁ sign"]
    first, again, other = ([c.encode(t, 1) for t in texts] for c in codecs)
    assert first == again and first != other
    assert first != [codecs[0].encode(t, 2) for t in texts]
    assert all(S.decoded(ids, raw) == text for ids, text in zip(first, texts))


def test_each_occurrence_of_a_word_draws_anew(model):
    ids = S.PieceCodec(model, 0.1).encode("theatre " * 2000)
    raw, cuts, word = S.piece_bytes(model), set(), []
    for piece in ids:
        if raw[piece].startswith(b" ") and word:
            cuts.add(tuple(word))
            word = []
        word.append(piece)
    assert len(cuts) > 10


def plain_pieces(codec, segment: str, key: int) -> list[str]:
    """Takes the best merge that is left, again and again; a merge is skipped by its own draw."""
    symbols = [(i, "▁" if c == " " else c) for i, c in enumerate(segment)]
    while True:
        best = None
        for at in range(len(symbols) - 1):
            piece = symbols[at][1] + symbols[at + 1][1]
            if piece in codec.scores and (best is None or codec.scores[piece] > codec.scores[best[1]]):
                draw = S._mixed(np.array([key ^ S._merge_code(symbols[at][0], len(piece))], np.uint64))[0]
                if draw >> np.uint64(32) >= codec.limit:
                    best = at, piece
        if best is None:
            return [piece for _, piece in symbols]
        at, piece = best
        symbols[at : at + 2] = [(symbols[at][0], piece)]


@pytest.mark.parametrize("short", [0, 40])
def test_pieces_are_those_of_plain_dropout(model, monkeypatch, short):
    monkeypatch.setattr(S, "SHORT", short)
    codec = S.PieceCodec(model, 0.2, 5)
    texts = [re.sub("[^a-z ]", "", t) for t in random_texts()[:60]]
    for key, (text, got) in enumerate(zip(texts, codec.encode_all(texts, list(range(60))))):
        text_key, expected = S._mixed(np.array([key + 5], np.uint64)), []
        for place, segment in enumerate(S._SEGMENT.findall(" " + text) if text else []):
            expected += plain_pieces(codec, segment, int(S._mixed(text_key + np.uint64(place))[0]))
        assert got.tolist() == [codec.ids[p] for p in expected]


def test_columns_and_odd_rows(spark, model):
    rows = [(1, None, 1), (2, "", 2), (None, "some words", 3), (4, "some words", 4), (4, "some words", 4)]
    encoded = S.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, decoded int"), model)
    got = S.decode_pieces(encoded, model).collect()
    assert all(r["decoded"] == r["text"] for r in got) and got[3]["piece_ids"] == got[4]["piece_ids"]
    assert S.encode_pieces(encoded.where("false"), model).count() == 0


def test_columns_decode_as_single_texts(model):
    codec, raw = S.PieceCodec(model, 0.2), S.piece_bytes(model)
    ids = [None, [], *(codec.encode(t) for t in [*TEXTS, "own ▁ sign"]), None, [raw.index(b"\xc3")]]
    column = pa.array(ids, pa.list_(pa.int32()))
    for part in (column, column.slice(3, 5), column.slice(0, 1), column.slice(0, 0)):
        expected = [None if i is None else S.decoded(i, raw) for i in part.to_pylist()]
        assert S.decoded_column(part, pa.array(raw, pa.large_binary())).to_pylist() == expected


def test_first_pairs_of_skipped_merges(model):
    """Words side by side and one by one take the same merges, whichever are skipped."""
    codec = S.PieceCodec(model, 0.1)
    for word in (" theatre", " naïve", "\n", " x\u2581y", " 日本語"):
        merges, _ = codec._merge(word, ())
        cases = [(word, ()), *((word, (m,)) for m in merges), (word, tuple(merges))]
        (taken, n_taken), (pieces, n_pieces) = codec._merge_side_by_side(cases)
        taken, pieces = np.split(taken, np.cumsum(n_taken)[:-1]), np.split(pieces, np.cumsum(n_pieces)[:-1])
        assert [(t.tolist(), p.tolist()) for t, p in zip(taken, pieces)] == [codec._merge(*case) for case in cases]

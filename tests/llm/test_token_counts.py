"""Token counts against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from regstats.llm.token_counts import count_tokens

#: Made-up scraps that are hard to cut: contractions, special tokens, composed characters, long runs.
SCRAPS = [
    "we'll ", "it's", "<|endoftext|>", "<|startoftext|> ", "été ", "한글", "  \n\n", " ", "1234 ", "5",
    "word ", "Strasseß ", "漢字、", "...", "'", "'re", "ΣΣ ", "\U0001f600", "İstanbul ", "x" * 90,
]


def texts() -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices(SCRAPS, k=n)) for n in (0, 1, 5, 40, 300, 2000)] * 2 + ["y" * 3000, "漢" * 2500, "a b " * 900, "e" + "́" * 1500]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_whole_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, rows = Tokenizer.from_file(path), list(enumerate(texts()))
    frame = spark.createDataFrame([*rows, (99, None), rows[5]], "doc_id int, text string")
    got = [(r["id"], r["n_bytes"], r["n_tokens"]) for r in count_tokens(frame, path, chunk=300, overlap=64).collect()]
    want = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in [*rows, (99, ""), rows[5]]]
    assert sorted(got) == sorted(want)


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id int, text string"), path).count() == 0

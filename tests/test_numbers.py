"""Number rules on the worked examples: token rule, whole-cell rule, plain decimals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regstats.functions.numbers import locale_number, plain_decimal, rewrite_number_tokens, token_number
from regstats.sources.htmlparse import rewrite_number_tokens as py_rewrite

# text, token rule, token rule then plain decimal, whole-cell rule
CASES = [
    ("1.234,56", "1234.56", 1234.56, 1234.56),
    ("12.345", "12345", 12345.0, 12345.0),
    ("123,4", "123.4", 123.4, 123.4),
    ("4.471,70", "4471.70", 4471.7, 4471.7),
    ("-1.234,5", "-1234.5", -1234.5, -1234.5),
    ("1234,56", "1234.56", 1234.56, 1234.56),
    ("12.34", "12.34", 12.34, 1234.0),
    ("0.123", "0123", 123.0, 123.0),
    ("1234.567", "1234.567", 1234.567, 1234567.0),
    ("31.12.2024", "31.12.2024", None, 31122024.0),
    ("12,5%", "12.5%", None, None),
    ("(1.234)", "(1234)", None, None),
    ("D.L. 3.500", "D.L. 3500", None, None),
    ("1d", "1d", None, None),
    ("-", "-", None, None),
]


@pytest.fixture(scope="module")
def results(spark):
    df = spark.createDataFrame([(t,) for t, *_ in CASES], "text string")
    rows = df.select(
        "text",
        rewrite_number_tokens(F.col("text")).alias("tok"),
        token_number(F.col("text")).alias("num"),
        locale_number(F.col("text")).alias("cell"),
    ).collect()
    return {r["text"]: r for r in rows}


@pytest.mark.parametrize("text,tok,num,cell", CASES)
def test_rules(results, text, tok, num, cell):
    r = results[text]
    assert r["tok"] == tok
    assert r["num"] == num
    assert r["cell"] == cell


@pytest.mark.parametrize("text,tok,num,cell", CASES)
def test_python_token_rule_agrees(text, tok, num, cell):
    assert py_rewrite(text) == tok


def test_token_rule_is_not_idempotent(spark):
    df = spark.createDataFrame([("1,234",)], "text string")
    once = df.select(rewrite_number_tokens(F.col("text")).alias("t"))
    twice = once.select(rewrite_number_tokens(F.col("t")).alias("t"))
    assert once.first()["t"] == "1.234"
    assert twice.first()["t"] == "1234"


def test_plain_decimal_never_nan(spark):
    df = spark.createDataFrame([("NaN",), ("inf",), (" 12.5 ",), ("+3",), (None,)], "text string")
    got = [r[0] for r in df.select(plain_decimal(F.col("text"))).collect()]
    assert got == [None, None, 12.5, None, None]


def test_word_boundaries_next_to_letters(spark):
    # a number glued to a letter is not a token; one after a space is
    df = spark.createDataFrame([("N°1.234,5",), ("año 2.024",), ("x1.234,5",)], "text string")
    got = [r[0] for r in df.select(rewrite_number_tokens(F.col("text"))).collect()]
    assert got == [py_rewrite("N°1.234,5"), py_rewrite("año 2.024"), py_rewrite("x1.234,5")]

"""Physical plans: Python only where needed, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from regstats import queries as Q
from regstats.operators.tables import chosen_grids
from regstats.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_filter_reaches_the_scan(spark, tables):
    plan = _plan(chosen_grids(read_table(spark, tables, "payloads"), ("eeff",)))
    assert "EqualTo(dataset,eeff)" in plan or "In(dataset, [eeff])" in plan, plan


def test_choices_aggregate_before_shuffle(spark, tables):
    plan = _plan(Q.first_valid_attempt(spark, tables))
    assert "partial_min_by" in plan

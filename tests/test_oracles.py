"""Each query that has reference SQL beside its code matches it at sf0.01."""

from __future__ import annotations

import importlib
import pathlib
import pkgutil

import pytest

import ringwatch.plans
from tests.compare import assert_same_rows, duck_rows

PLANS_DIR = pathlib.Path(ringwatch.plans.__file__).parent


def _plan_functions():
    found = {}
    for info in pkgutil.iter_modules([str(PLANS_DIR)]):
        module = importlib.import_module(f"ringwatch.plans.{info.name}")
        for name in dir(module):
            found.setdefault(name, getattr(module, name))
    return found


SQL_FILES = sorted(PLANS_DIR.glob("*.sql"))


def _check(spark, data_dir, sql_file):
    query = _plan_functions()[sql_file.stem]
    df = query(spark, data_dir)
    rows = df.collect()
    cols, expected = duck_rows(data_dir, sql_file.read_text())
    assert_same_rows(rows, df.columns, cols, expected, sql_file.stem)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, sf001, sql_file):
    _check(spark, sf001, sql_file)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, sql_file):
    _check(spark, odd_dir, sql_file)

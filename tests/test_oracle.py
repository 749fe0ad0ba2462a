"""Every analysis with reference SQL returns the same rows as that SQL (DuckDB), on the
small standard tables and on the odd tables with NULLs, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

import support
from ledgerlens.operators.sql import names, reference_sql
from ledgerlens.plans import jobs

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck_cons(data_root):
    return {f: support.duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, duck_cons, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    rows = df.collect()
    expected = support.duck_rows(duck_cons[folder], reference_sql(name))
    assert df.columns == expected[0]
    problems = support.compare(rows, expected)
    assert not problems, problems

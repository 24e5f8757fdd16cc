"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from planloom import jobs
from planloom.operators import changes

from .oracle import assert_same


def test_expire_changes_matches_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert_same(jobs.expire_changes(spark, folder), folder, changes.EXPIRE_CHANGES_SQL)

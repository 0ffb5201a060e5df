"""Every job that has reference SQL returns exactly the SQL's rows, on the
regular tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from basketry.plans import sql as reference
from basketry.plans.registry import JOBS
from tests.conftest import data_root
from tests.helpers import diff, duck, spark_rows, sql_rows

NAMES = reference.available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = JOBS[name](spark, folder)
    expected = sql_rows(con, reference.load(name))
    got = spark_rows(df)
    assert sum(got.values()) == sum(expected.values()), diff(got, expected)
    assert got == expected, diff(got, expected)

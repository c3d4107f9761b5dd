"""Every job with a SQL statement returns exactly the statement's rows and columns."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, delivery, duck_connection, spark_rows
from tomo import jobs, jobs_sql

CHECKED = sorted(name[:-4].lower() for name in dir(jobs_sql) if name.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    root = delivery(request.param)
    con = duck_connection(root)
    yield root, con
    con.close()


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_its_sql(spark, dataset, name):
    root, con = dataset
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    cursor = con.execute(sql)
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    df = getattr(jobs, name)(spark, root)
    assert df.columns == expected_columns
    assert_same_rows(spark_rows(df), expected, name)

"""Each table job agrees with its plain-SQL restatement run by DuckDB."""

from __future__ import annotations

import pytest

from matchlab.operators.reference_sql import TABLE_QUERIES_SQL
from matchlab.plans import tables

from .conftest import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(TABLE_QUERIES_SQL))
def test_table_job_matches_sql(spark, sf, name):
    data_dir = sf_dir(sf) if sf != "odd" else sf_dir("odd")
    df = getattr(tables, name)(spark, data_dir)
    con = duck_connection(data_dir)
    expected = rows_of_duck(con, TABLE_QUERIES_SQL[name], df.columns)
    assert_same_rows(rows_of_spark(df), expected)

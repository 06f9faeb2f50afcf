"""Each report against its reference SQL (DuckDB over the same Parquet files)."""

import pytest
from compare import assert_same, duck
from wardstat.operators import alert_sql, limits
from wardstat.plans import alerts as A
from wardstat.plans import reports as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    return path, duck(path)


def test_alerts_match_where_many_fire(spark, data_root):
    import os

    path = os.path.join(data_root, "sf0.1")
    assert assert_same(A.model_results(spark, path), duck(path), alert_sql.MODEL_RESULTS_SQL) > 0


def test_preview_rows_are_rows_of_the_table(spark, tables):
    from collections import Counter

    path, con = tables
    columns = "patient_id, cpmrn, encounters, hospital_name, icu_discharge_disposition"
    rows = Counter(con.sql(f"SELECT {columns} FROM icu_stays").fetchall())
    got = Counter(tuple(r) for r in R.stays_preview(spark, path).select(*columns.split(", ")).collect())
    assert got <= rows and sum(got.values()) == min(1000, sum(rows.values()))

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from wardstat.sources.ingest import ingest_stays, problem_counts


def _write(folder, name, ts_type):
    # Made-up stays: one sound row and one that ends before it starts.
    table = pa.table(
        {
            "patient_id": ["p1", "p2"],
            "hospital_name": ["A", "A"],
            "icu_admit_date": pa.array([dt.datetime(2025, 11, 1, 23, 30), dt.datetime(2025, 11, 5)], ts_type),
            "icu_discharge_date": pa.array([dt.datetime(2025, 11, 2, 1, 0), dt.datetime(2025, 11, 4)], ts_type),
            "icu_discharge_disposition": ["Death", None],
            "loaded_at": pa.array([dt.datetime(2025, 11, 2), dt.datetime(2025, 11, 5)], ts_type),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    return path


def test_both_timestamp_kinds_read_as_the_same_instants(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-")
    naive = _write(folder, "naive.parquet", pa.timestamp("us"))
    aware = _write(folder, "aware.parquet", pa.timestamp("us", tz="UTC"))
    a = ingest_stays(spark, naive).collect()
    b = ingest_stays(spark, aware).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert a[0]["icu_admit_date"] == dt.datetime(2025, 11, 1, 23, 30)
    assert (a[0]["is_death"], a[0]["problem"], a[1]["problem"]) == (True, None, "ends_before_start")
    assert a[0]["cpmrn"] is None and a[0]["encounters"] is None
    counts = {r["problem"]: r["n_rows"] for r in problem_counts(ingest_stays(spark, [naive, aware])).collect()}
    assert counts == {None: 2, "ends_before_start": 2}

import datetime as dt
import os
import tempfile

from fixtures import stay, stays_df, ts

from wardstat.functions import calendar as cal
from wardstat.streaming.incremental import day_totals, in_months
from wardstat.streaming.occupancy import OccupancyBoard, run_occupancy


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# Made-up stays arriving in three files: the last file re-sends a row and adds a late discharge.
BATCHES = [
    [
        stay("A", ts("2025-11-01T08:00"), ts("2025-11-02T09:00"), "Death", None, "p1", ts("2025-11-02T10:00")),
        stay("A", ts("2025-11-01T09:00"), ts("2025-11-02T12:00"), "Home", None, "p2", ts("2025-11-02T13:00")),
        stay("B", ts("2025-11-01T09:00"), None, None, None, "p3", ts("2025-11-01T10:00")),
    ],
    [
        stay("B", ts("2025-11-01T09:00"), ts("2025-11-03T09:00"), "death", None, "p3", ts("2025-11-03T10:00")),
        stay(None, ts("2025-11-01T09:00"), ts("2025-11-03T09:00"), "Home", None, "p4", ts("2025-11-03T10:00")),
    ],
    [
        stay("A", ts("2025-11-01T08:00"), ts("2025-11-02T09:00"), "Death", None, "p1", ts("2025-11-05T10:00")),
        stay("C", ts("2025-10-20T08:00"), ts("2025-10-31T23:00"), "Home", None, "p5", ts("2025-11-20T10:00")),
    ],
]


def _land(spark, folder, rows, name):
    stays_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_one_late_row_reads_only_the_months_touched(spark):
    days = [dt.date(2021, 3, 4), dt.date(2025, 10, 1), dt.date(2025, 11, 2)]
    touched = spark.createDataFrame([("A", d) for d in days], "hospital_name string, date date")
    between = [stay("A", ts(f"{y}-06-01T08:00"), ts(f"{y}-06-02T08:00"), "Home") for y in range(2021, 2026)]
    rows = between + [stay("A", ts(f"{d}T08:00"), ts(f"{d}T18:00"), "Home") for d in days]
    path = os.path.join(tempfile.mkdtemp(prefix="run-stream-"), "stays")
    stays_df(spark, rows).write.parquet(path)
    stays = spark.read.parquet(path)
    assert _rows(day_totals(stays, touched), "date", "total_patients") == [(d, 1) for d in days]
    read = stays.filter(in_months("icu_discharge_date", sorted(cal.idx_of(d) for d in days)))
    assert read.count() == len(days)
    pushed = read._jdf.queryExecution().executedPlan().toString().split("PushedFilters: [")[1]
    assert pushed.startswith("Or(And(GreaterThanOrEqual(icu_discharge_date,2021-03-01")


def test_the_occupancy_board_is_the_same_for_any_batches_and_after_a_restart(spark):
    late = [
        [stay("A", ts("2025-11-01T08:00"), ts("2025-11-19T09:00"), "Home", None, "p1")],  # its open row arrives later
        [stay("A", ts("2025-11-01T08:00"), None, None, None, "p1"), stay("A", ts("2025-11-10T08:00"), None, None, None, "p2"), stay(None, ts("2025-11-18T08:00"), None, None, None, "p3")],
        [stay("A", ts("2025-11-10T08:00"), None, None, None, "p2"), stay("A", ts("2025-11-12T08:00"), None, None, None, "p2"), stay("B", ts("2025-08-20T08:00"), None, None, None, "p4")],
        [stay("A", None, None, None, None, "p5"), stay("B", ts("2025-11-20T08:00"), None, None, None, "p6")],
    ]
    root = tempfile.mkdtemp(prefix="run-board-")
    board = OccupancyBoard(spark, os.path.join(root, "one"))
    for i, rows in enumerate(late):
        _land(spark, os.path.join(root, "landing"), rows, f"b{i}")
        run_occupancy(spark, os.path.join(root, "landing"), board, os.path.join(root, "checkpoint-one"))
    again = OccupancyBoard(spark, os.path.join(root, "all"))
    run_occupancy(spark, os.path.join(root, "landing"), again, os.path.join(root, "checkpoint-all"))
    want = {(None, 1, 1), ("A", 2, 9)}
    assert {tuple(r) for r in board.read().collect()} == {tuple(r) for r in again.read().collect()} == want
    assert board.stays.read().filter("admit_day < '2025-08-21'").count() == 0, "old stays are forgotten"

import datetime as dt

import pytest
from fixtures import stay, stays_df, ts
from wardstat.functions.columns import fixed2, fixed2_ties_up, is_death, rate_2dp
from wardstat.operators import mortality
from wardstat.sources.ingest import flag_stays

AS_OF = dt.date(2025, 11, 6)

# Made-up stays of two hospitals, including a stay that ends on its admission day and open stays.
TWO_HOSPITALS = [
    stay("A", ts("2025-10-30T08:00"), ts("2025-11-02T10:00"), "Death", 0.10),
    stay("A", ts("2025-11-01T09:00"), ts("2025-11-03T09:00"), "Discharged", 0.10),
    stay("A", ts("2025-11-01T22:00"), ts("2025-11-03T01:00"), "Brain DEATH", 0.20),
    stay("A", ts("2025-11-04T23:00"), ts("2025-11-04T23:30"), None, None),
    stay("A", ts("2025-11-05T07:00"), None, None, 0.10),
    stay("B", ts("2025-10-10T12:00"), ts("2025-10-12T12:00"), "Expired", None),
    stay("B", ts("2025-11-02T12:00"), None, "death", None),
]


@pytest.fixture(scope="module")
def two_hospitals(spark):
    return stays_df(spark, TWO_HOSPITALS)


def _nulls_first(t):
    return tuple((x is not None, 0 if x is None else x) for x in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_nulls_first)


def test_rate_rounds_half_to_even_on_the_double(spark):
    df = spark.createDataFrame([(1, 32), (5, 32), (23, 4000), (0, 5)], "d long, n long")
    assert [r[0] for r in df.select(rate_2dp("d", "n")).collect()] == [3.12, 15.62, 0.57, 0.0]


def test_death_rule(spark):
    texts = ["Death", " Death", "BRAIN DEATH", "Expired", "Deceased", "ＤＥＡＴＨ", "", None, "no death recorded"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_death("t")).collect()] == [True, True, True, False, False, False, False, False, True]


def test_two_decimal_text(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (1.005,), (-0.125,), (None,)], "x double")
    got = df.select(fixed2("x"), fixed2_ties_up("x")).collect()
    assert [tuple(r) for r in got] == [("0.12", "0.13"), ("0.38", "0.38"), ("1.00", "1.00"), ("-0.12", "-0.13"), (None, None)]


def test_monthly_and_daily_mortality(two_hospitals):
    assert rows(mortality.monthly_mortality(two_hospitals), "hospital_name", "year", "month", "total_patients", "deaths", "mortality_rate") == [
        ("A", 2025, 11, 4, 2, 50.0),
        ("B", 2025, 10, 1, 0, 0.0),
    ]
    assert rows(mortality.daily_mortality(two_hospitals, "2025-11-03"), "hospital_name", "total_patients", "deaths", "mortality_rate") == [
        ("A", 2, 1, 50.0)
    ]


def test_current_month_counts_admissions(two_hospitals):
    got = rows(mortality.month_mortality_all(two_hospitals, 2025, 11, AS_OF), "hospital_name", "total_patients", "deaths", "mortality_rate")
    assert got == [("A", 4, 1, 25.0), ("B", 1, 1, 100.0)]
    past = rows(mortality.month_mortality_all(two_hospitals, 2025, 10, AS_OF), "hospital_name", "total_patients")
    assert past == [("B", 1)]
    assert rows(mortality.month_mortality_one(two_hospitals, "B", 2025, 11, AS_OF), "hospital_name") == [("B",)]


def test_expected_rate(two_hospitals):
    assert rows(mortality.expected_rate(two_hospitals), "hospital_name", "expected_death_percentage") == [("A", 0.10)]


def test_stays_ingest_flags(spark):
    bad = [
        stay(None, ts("2025-01-01T00:00"), None),
        stay("A", None, ts("2025-01-02T00:00")),
        stay("A", ts("2025-01-05T00:00"), ts("2025-01-02T00:00"), "Death"),
        stay("A", ts("2025-01-01T00:00"), ts("2025-01-02T00:00"), None, 1.5),
        stay("A", ts("2025-01-01T00:00"), ts("2025-01-02T00:00"), " death ", 0.2),
    ]
    got = [(r["problem"], r["is_death"], r["is_open"]) for r in flag_stays(stays_df(spark, bad)).collect()]
    assert got == [
        ("no_hospital", False, True),
        ("no_admit", False, False),
        ("ends_before_start", True, False),
        ("bad_expected", False, False),
        (None, True, False),
    ]

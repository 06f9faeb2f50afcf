import datetime as dt

import pytest
from fixtures import monthly_df

from wardstat.operators import limits, movers, summaries
from wardstat.sources import schemas


def _series(rates):
    out = {}
    for i, r in enumerate(rates):
        y, m = divmod(2024 * 12 + i, 12)
        out[(y, m + 1)] = (1000, int(round(r * 10)))
    return out


def test_control_limits_and_series_breaches(spark):
    monthly = monthly_df(
        spark,
        {"eleven": _series([2.0] * 10 + [20.0]), "ten": _series([2.0] * 9 + [20.0]), "one": _series([5.0])},
    )
    stats = {r["hospital_name"]: r for r in limits.hospital_statistics(monthly).collect()}
    assert stats["eleven"]["avg_mortality_rate"] == pytest.approx(3.6364, abs=1e-4)
    assert stats["eleven"]["std_deviation"] == pytest.approx(5.1746, abs=1e-4)
    assert stats["eleven"]["threshold_3sd"] == pytest.approx(19.1603, abs=1e-4)
    assert stats["ten"]["threshold_3sd"] == pytest.approx(20.0)
    assert (stats["one"]["std_deviation"], stats["one"]["threshold_3sd"]) == (0.0, 5.0)
    breaches = [(r["hospital_name"], r["mortality_rate"]) for r in limits.series_breaches(monthly).collect()]
    assert breaches == [("eleven", 20.0)]


def test_null_rate_gives_no_limit(spark):
    rows = [("h", 2025, 1, 10, 1, 10.0, None), ("h", 2025, 2, 10, 1, None, None)]
    monthly = spark.createDataFrame(rows, schemas.MONTHLY)
    r = limits.hospital_statistics(monthly).collect()[0]
    assert (r["avg_mortality_rate"], r["std_deviation"], r["threshold_3sd"]) == (None, 0.0, None)
    empty = limits.range_statistics(monthly, "nobody").collect()[0]
    assert (empty["n_months"], empty["avg_mortality_rate"], empty["threshold_3sd"]) == (0, None, None)


def test_daily_breaches(spark):
    day = dt.date(2025, 11, 19)
    daily = spark.createDataFrame(
        [("hot", day, 2, 1, 50.0, None), ("calm", day, 20, 1, 5.0, None), ("nolimit", day, 1, 1, 100.0, None)], schemas.DAILY
    )
    lim = spark.createDataFrame([("hot", 3.6, 5.2, 19.16, None), ("calm", 3.6, 5.2, 19.16, None)], schemas.LIMITS)
    assert [r["hospital_name"] for r in limits.daily_breaches(daily, lim, day).collect()] == ["hot"]


# (deaths, stays) per month, May to October 2025, made up for the test. From September to October the deaths of
# Rowan rise by 8, of Aspen and Cedar by 6, of Maple by 4 and of Holly by 3; those of Birch and Larch fall by 7,
# of Willow by 5, of Hazel by 4 and of Juniper by 3. The last four don't belong in the report.
MOVERS = {
    "Rowan": [(2, 40), (1, 44), (3, 50), (2, 40), (4, 50), (12, 48)],
    "Cedar": [(0, 20), (1, 20), (2, 25), (0, 18), (1, 25), (7, 35)],
    "Aspen": [(5, 100), (3, 90), (4, 80), (6, 100), (2, 80), (8, 100)],
    "Maple": [(1, 10), (1, 10), (0, 12), (2, 16), (3, 30), (7, 35)],
    "Holly": [(9, 90), (7, 70), (8, 80), (6, 60), (5, 50), (8, 40)],
    "Larch": [(10, 100), (11, 110), (12, 120), (13, 130), (14, 140), (7, 140)],
    "Birch": [(4, 50), (6, 60), (5, 50), (7, 70), (9, 60), (2, 40)],
    "Willow": [(2, 20), (3, 30), (4, 40), (5, 50), (6, 40), (1, 50)],
    "Hazel": [(1, 50), (2, 50), (1, 50), (3, 50), (5, 100), (1, 10)],
    "Juniper": [(3, 30), (2, 20), (1, 10), (2, 20), (4, 50), (1, 25)],
    "Oak CHILDREN's Wing": [(0, 30)] * 5 + [(11, 30)],
    "Listed Elm": [(2, 30)] * 5 + [(15, 30)],
    "Poplar without June": [(1, 20), None, (1, 20), (1, 20), (1, 20), (10, 20)],
    "Pine plus one": [(3, 30)] * 5 + [(4, 30)],
}


@pytest.fixture(scope="module")
def movers_tables(spark):
    spec = {h: {(2025, 5 + i): (c[1], c[0]) for i, c in enumerate(cells) if c} for h, cells in MOVERS.items()}
    monthly = monthly_df(spark, spec)
    excl = spark.createDataFrame([("Listed Elm", "made up", None), ("Listed Elm", "made up", None)], schemas.EXCLUSIONS)
    return monthly, excl


def test_movers_report_places(movers_tables):
    monthly, excl = movers_tables
    got = {(r["direction"], r["rank"]): r for r in movers.movers_report(monthly, excl).collect()}
    assert [got[("worsened", i)]["hospital_name"] for i in range(1, 6)] == ["Rowan", "Aspen", "Cedar", "Maple", "Holly"]
    assert [got[("improved", i)]["hospital_name"] for i in range(1, 6)] == ["Birch", "Larch", "Willow", "Hazel", "Juniper"]
    assert got[("worsened", 1)]["rate_difference"] == pytest.approx(17.0)
    assert got[("improved", 5)]["rate_difference"] == pytest.approx(-4.0)
    assert got[("worsened", 1)]["monthly_deaths"] == {5: 2, 6: 1, 7: 3, 8: 2, 9: 4, 10: 12}


def test_two_month_movers_include_incomplete_hospitals(movers_tables):
    monthly, excl = movers_tables
    top = {r["hospital_name"] for r in movers.top_movers(monthly, excl).collect()}
    assert "Poplar without June" in top and "Listed Elm" not in top and "Oak CHILDREN's Wing" not in top and "Pine plus one" not in top
    marks = {r["hospital_name"]: r["reason"] for r in movers.hospital_exclusion(monthly, excl).collect()}
    assert marks["Listed Elm"] == "list" and marks["Oak CHILDREN's Wing"] == "child" and marks["Maple"] is None


def test_change_summary_counts_before_the_cut(movers_tables):
    monthly, excl = movers_tables
    got = {r["direction"]: r for r in movers.change_summary(monthly, excl).collect()}
    assert got["worsened"]["n_hospitals"] == 6 and got["improved"]["n_hospitals"] == 5
    assert got["total"]["n_hospitals"] == 11 and got["total"]["mean_change"] is None
    assert got["worsened"]["max_change"] == 9


def test_pivot_cells(spark):
    rows = [("h", 2025, 5, 8, 1, 12.5, None), ("h", 2025, 6, 8, 3, None, None), ("h", 2025, 7, 8, 0, 0.125, None)]
    pivot = movers.month_pivot(spark.createDataFrame(rows, schemas.MONTHLY)).collect()[0]
    assert (pivot["m05"], pivot["m06"], pivot["m07"], pivot["m08"]) == ("12.50% (1)", "nan% (3)", "0.12% (0)", "0.00% (0)")


def test_positions_are_global_and_consecutive(spark, movers_tables):
    monthly, _ = movers_tables
    got = [(r["seq"], r["hospital_name"], r["month"]) for r in summaries.monthly_read(monthly).collect()]
    got.sort()
    assert [s for s, _, _ in got] == list(range(1, len(got) + 1))
    assert [(h, m) for _, h, m in got] == sorted((h, m) for _, h, m in got)


def test_series_and_reads_take_a_hospital_and_a_month_range(spark, movers_tables):
    monthly, _ = movers_tables
    rows = sorted(limits.hospital_series(monthly, "Rowan", "2025-06-15", "2025-08-02").collect(), key=lambda r: r["month"])
    assert [(r["month"], r["month_name"], r["label"]) for r in rows] == [
        (6, "June", "June 2025"),
        (7, "July", "July 2025"),
        (8, "August", "August 2025"),
    ]
    assert {r["threshold_3sd"] for r in rows} == {rows[0]["threshold_3sd"]}
    read = summaries.monthly_read(monthly, "Maple", "2025-09-30", None).collect()
    assert sorted((r["seq"], r["month"]) for r in read) == [(1, 9), (2, 10)]
    pooled = limits.range_statistics(monthly, "", "2025-05-01", "2025-05-31").collect()[0]
    assert pooled["n_months"] == len(MOVERS)

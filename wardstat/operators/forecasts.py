"""What the stays known so far tell of days and months that are not over: late reports, lengths of stay, beds needed."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import TOLERANCE, is_death
from wardstat.operators.mortality import ADMIT, DEFAULT_AS_OF, DISCHARGE, DISPOSITION

H = "hospital_name"
LONGEST_DELAY = 90  # days; later reports count as this late


def _at(values: list[float], index: Column) -> Column:
    """The value at a 0-based index, in the plan as a constant array."""
    return F.get(F.lit(values), index)


def month_nowcast(stays: DataFrame, as_of="2025-10-31") -> DataFrame:
    """Each hospital's stays and deaths of the month of ``as_of`` as reported by then, and as expected once all reports are in.

    From day to day after discharge, the reports of all hospitals grow by some
    factor. A row stands for as many as the factors of the days still ahead of it multiply to.
    """
    as_of = cal.as_date(as_of)
    known = stays.filter((F.col(DISCHARGE) < cal.day_after(as_of)) & (F.col("loaded_at") < cal.day_after(as_of)))
    delay = F.least(F.greatest(F.datediff("loaded_at", DISCHARGE), F.lit(0)), F.lit(LONGEST_DELAY))
    age = F.datediff(cal.date_lit(as_of), DISCHARGE)
    # At most 91 x 91 rows.
    counts = known.groupBy(F.least(age, F.lit(LONGEST_DELAY)).alias("age"), delay.alias("delay")).count().collect()
    growth = []
    for day in range(LONGEST_DELAY, 0, -1):
        before = sum(r["count"] for r in counts if r["age"] >= day > r["delay"])
        upto = sum(r["count"] for r in counts if r["age"] >= day >= r["delay"])
        growth.append(upto / before if before else 1.0)
    weights = list(accumulate(growth, lambda a, b: a * b, initial=1.0))[::-1]  # by days since discharge
    rows = known.filter(cal.ts_in_month(DISCHARGE, cal.idx_of(as_of))).withColumns({"weight": _at(weights, age), "died": is_death(DISPOSITION)})
    sums = rows.groupBy(H).agg(
        F.count(F.lit(1)).alias("reported_patients"),
        F.count_if("died").alias("reported_deaths"),
        F.sum("weight").alias("expected_patients"),
        F.sum(F.when(F.col("died"), F.col("weight")).otherwise(0.0)).alias("expected_deaths"),
    )
    return sums.withColumn("expected_rate", F.col("expected_deaths") / F.col("expected_patients") * 100)


def stay_lengths(stays: DataFrame, as_of) -> DataFrame:
    """Rows per hospital, length in days and whether the stay has ended; lengths of unfinished stays run to ``as_of``."""
    last = cal.date_lit(as_of)
    ended = F.coalesce(F.to_date(DISCHARGE) <= last, F.lit(False))
    length = F.datediff(F.when(ended, F.to_date(DISCHARGE)).otherwise(last), ADMIT)
    sound = (F.col(ADMIT) < cal.day_after(as_of)) & F.coalesce(F.to_date(DISCHARGE) >= F.to_date(ADMIT), F.lit(True))
    return stays.filter(sound).groupBy(H, length.alias("day"), ended.alias("ended")).agg(F.count(F.lit(1)).alias("n"))


def stay_curves(stays: DataFrame, as_of=None) -> DataFrame:
    """The share of each hospital's patients still in after so many days, with open stays as unfinished (Kaplan-Meier)."""
    days = stay_lengths(stays, cal.as_date(as_of, DEFAULT_AS_OF)).groupBy(H, "day").agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("ended"), F.col("n"))), F.lit(0)).alias("left_icu"))
    by_day = Window.partitionBy(H).orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))).filter("left_icu > 0")
    still_in = F.product(1 - F.col("left_icu") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    half = F.min(F.when(F.col("still_in") <= 0.5 + TOLERANCE, F.col("day"))).over(Window.partitionBy(H))
    return at_risk.withColumn("still_in", still_in).select(H, "day", "at_risk", "left_icu", "still_in", half.alias("median_days"))


def bed_forecast(stays: DataFrame, as_of="2025-10-31", horizon: int = 14, recent: int = 28) -> DataFrame:
    """Expected ICU census of each hospital on each of the ``horizon`` days after ``as_of``.

    Patients who are in stay on as long as patients of all hospitals did after
    as many days. New ones come at the rate of the last ``recent`` days.
    """
    as_of = cal.as_date(as_of)
    lengths = stay_lengths(stays.filter(F.col(H).isNotNull()), as_of).checkpoint()
    per_day = {(r["day"], r["ended"]): r["n"] for r in lengths.groupBy("day", "ended").agg(F.sum("n").alias("n")).collect()}  # by the calendar
    longest = max((day for day, _ in per_day), default=0)
    left = sum(per_day.values())
    still_in = [1.0]  # the share of stays that last so many days or longer
    for day in range(longest + horizon + 1):
        ended = per_day.get((day, True), 0)
        # Once nobody leaves any more, those who are in stay: their stays were never closed.
        still_in.append(still_in[-1] * (1 - ended / left) if ended < left else still_in[-1])
        left -= ended + per_day.get((day, False), 0)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    staying = lengths.filter(~F.col("ended")).select(H, "n", "day", ahead)
    staying = staying.select(H, "ahead", (F.col("n") * _at(still_in, F.col("day") + F.col("ahead")) / _at(still_in, F.col("day") + 1)).alias("beds"))
    # A new patient of any day up to the one in question is in if the stay lasts that long.
    of_new = [sum(still_in[:days]) for days in range(horizon + 1)]
    first = F.date_sub(cal.date_lit(as_of), recent - 1)
    admitted = stays.filter(F.col(H).isNotNull() & (F.col(ADMIT) < cal.day_after(as_of))).groupBy(H).agg(F.count_if(F.to_date(ADMIT) >= first).alias("n"))
    coming = admitted.select(H, "n", ahead).select(H, "ahead", (F.col("n") / recent * _at(of_new, F.col("ahead"))).alias("beds"))
    beds = staying.unionByName(coming).groupBy(H, "ahead").agg(F.sum("beds").alias("forecast_census"))
    return beds.select(H, F.date_add(cal.date_lit(as_of), F.col("ahead")).alias("date"), "forecast_census")


# Reference SQL (DuckDB) with the default arguments.
STAY_CURVES_SQL = """
WITH s AS (
  SELECT hospital_name AS h, CAST(timezone('UTC', icu_admit_date) AS DATE) AS a, CAST(timezone('UTC', icu_discharge_date) AS DATE) AS z FROM icu_stays),
l AS (SELECT h, coalesce(z <= DATE '2025-11-19', false) AS done, CASE WHEN z <= DATE '2025-11-19' THEN z ELSE DATE '2025-11-19' END - a AS n
      FROM s WHERE a <= DATE '2025-11-19' AND coalesce(z >= a, true)),
d AS (SELECT h, n, count(*) AS gone FROM l WHERE done GROUP BY ALL),
r AS (SELECT h, n, gone, (SELECT count(*) FROM l WHERE l.h IS NOT DISTINCT FROM d.h AND l.n >= d.n) AS at_risk FROM d),
k AS (SELECT *, CASE WHEN min(at_risk - gone) OVER w = 0 THEN 0 ELSE exp(sum(ln(CASE WHEN at_risk = gone THEN 1 ELSE 1 - gone / at_risk END)) OVER w) END AS still_in
      FROM r WINDOW w AS (PARTITION BY h ORDER BY n))
SELECT h AS hospital_name, CAST(n AS INTEGER) AS day, at_risk, gone AS left_icu, still_in,
       CAST(min(n) FILTER (WHERE still_in <= 0.5 + 1e-9) OVER (PARTITION BY h) AS INTEGER) AS median_days
FROM k
"""

MONTH_NOWCAST_SQL = """
WITH s AS (
  SELECT hospital_name, coalesce(contains(lower(icu_discharge_disposition), 'death'), false) AS died,
         CAST(timezone('UTC', icu_discharge_date) AS DATE) AS z, CAST(timezone('UTC', loaded_at) AS DATE) AS l FROM icu_stays),
k AS (SELECT *, least(greatest(l - z, 0), 90) AS delay, DATE '2025-10-31' - z AS age FROM s WHERE z <= DATE '2025-10-31' AND l <= DATE '2025-10-31'),
g AS (SELECT d, coalesce(count(*) FILTER (WHERE delay <= d) / nullif(count(*) FILTER (WHERE delay < d), 0), 1) AS growth
      FROM range(1, 91) t(d) LEFT JOIN k ON age >= d GROUP BY d),
w AS (SELECT *, (SELECT coalesce(product(growth), 1) FROM g WHERE d > age) AS weight FROM k WHERE z >= DATE '2025-10-01')
SELECT hospital_name, count(*) AS reported_patients, count(*) FILTER (WHERE died) AS reported_deaths, sum(weight) AS expected_patients,
       coalesce(sum(weight) FILTER (WHERE died), 0) AS expected_deaths, coalesce(sum(weight) FILTER (WHERE died), 0) / sum(weight) * 100 AS expected_rate
FROM w GROUP BY hospital_name
"""

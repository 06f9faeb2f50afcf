"""Hospitals against what is expected of them: a running sum over time, and limits around the rate of their peers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import TOLERANCE, is_death, month_index
from wardstat.operators.mortality import DISCHARGE, DISPOSITION
from wardstat.operators.movers import report_hospitals

H = "hospital_name"


def mortality_cusum(stays: DataFrame, odds_ratio: float = 2.0, limit: float = 4.5) -> DataFrame:
    """Per hospital and discharge day, how far deaths run above expectation so far; above ``limit`` is a signal.

    The expected chance of death is the hospital's smallest one. Each day adds
    the evidence that the odds of death are ``odds_ratio`` times the expected
    ones, and the sum never falls below 0. Such a sum equals the plain running
    sum less its lowest value so far (0 at most), so two windows over a hospital's days give it.
    """
    p = F.min("expected_death_percentage").alias("p")
    expected = stays.filter(F.col(H).isNotNull()).groupBy(H).agg(p).filter("p > 0 AND p < 1")
    days = (
        stays.filter(F.col(H).isNotNull() & F.col(DISCHARGE).isNotNull())
        .groupBy(H, F.to_date(DISCHARGE).alias("date"))
        .agg(F.count(F.lit(1)).alias("total_patients"), F.count_if(is_death(DISPOSITION)).alias("deaths"))
        .join(expected, H)
    )
    evidence = F.col("deaths") * math.log(odds_ratio) - F.col("total_patients") * F.log(1 - F.col("p") + odds_ratio * F.col("p"))
    so_far = Window.partitionBy(H).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = days.withColumn("_sum", F.sum(evidence).over(so_far)).withColumn("_lowest", F.least(F.min("_sum").over(so_far), F.lit(0.0)))
    cusum = F.col("_sum") - F.col("_lowest")
    return sums.select(
        H, "date", "total_patients", "deaths", (F.col("p") * F.col("total_patients")).alias("expected_deaths"), cusum.alias("cusum"), (cusum > limit).alias("signal")
    )


def peer_funnel(monthly: DataFrame, exclusions: DataFrame, start: str = "2024-11", end: str = "2025-10") -> DataFrame:
    """Each hospital's mortality over a range of months, with limits of 3 SD around the rate of all together.

    The limits widen for hospitals with few patients. Hospitals that reports leave out don't count as peers either.
    """
    rows = monthly.filter(month_index("year", "month").between(cal.parse_month(start), cal.parse_month(end)))
    totals = rows.groupBy(H).agg(F.sum("total_patients").alias("total_patients"), F.sum("deaths").alias("deaths")).filter("total_patients > 0")
    hospitals = report_hospitals(totals, exclusions)
    peers = hospitals.agg(F.sum("deaths"), F.sum("total_patients")).first()  # two numbers
    p = (peers[0] or 0) / (peers[1] or 1)
    rate, spread = F.col("deaths") / F.col("total_patients") * 100, 300 * F.sqrt(F.lit(p * (1 - p)) / F.col("total_patients"))
    limits = hospitals.withColumns(
        {
            "mortality_rate": rate,
            "peer_rate": F.lit(100 * p),
            "lower_limit": F.greatest(F.lit(0.0), 100 * p - spread),
            "upper_limit": F.least(F.lit(100.0), 100 * p + spread),
        }
    )
    high, low = F.col("mortality_rate") - F.col("upper_limit") > TOLERANCE, F.col("lower_limit") - F.col("mortality_rate") > TOLERANCE
    return limits.withColumn("position", F.when(high, "high").when(low, "low").otherwise("within"))


# Reference SQL (DuckDB) with the default arguments. The running sum is taken day by day.
MORTALITY_CUSUM_SQL = """
WITH RECURSIVE p AS (
  SELECT hospital_name, min(expected_death_percentage) AS p FROM icu_stays WHERE hospital_name IS NOT NULL
  GROUP BY hospital_name HAVING min(expected_death_percentage) > 0 AND min(expected_death_percentage) < 1),
d AS (
  SELECT hospital_name, CAST(timezone('UTC', icu_discharge_date) AS DATE) AS date, count(*) AS n,
         count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS k
  FROM icu_stays WHERE icu_discharge_date IS NOT NULL AND hospital_name IS NOT NULL GROUP BY ALL),
x AS (SELECT *, k * ln(2) - n * ln(1 - p + 2 * p) AS w, row_number() OVER (PARTITION BY hospital_name ORDER BY date) AS i FROM d JOIN p USING (hospital_name)),
s AS (SELECT hospital_name, i, greatest(0, w) AS c FROM x WHERE i = 1
      UNION ALL SELECT x.hospital_name, x.i, greatest(0, s.c + x.w) FROM s JOIN x ON x.hospital_name = s.hospital_name AND x.i = s.i + 1)
SELECT hospital_name, date, n AS total_patients, k AS deaths, p * n AS expected_deaths, c AS cusum, c > 4.5 AS signal FROM s JOIN x USING (hospital_name, i)
"""

PEER_FUNNEL_SQL = """
WITH h AS (
  SELECT hospital_name, CAST(sum(total_patients) AS BIGINT) AS total_patients, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM monthly_cache WHERE make_date(year, month, 1) BETWEEN DATE '2024-11-01' AND DATE '2025-10-01'
    AND hospital_name NOT IN (SELECT hospital_name FROM exclusion_list) AND NOT contains(lower(hospital_name), 'child')
  GROUP BY hospital_name HAVING sum(total_patients) > 0),
r AS (SELECT *, deaths * 100.0 / total_patients AS mortality_rate, (SELECT sum(deaths) * 100.0 / sum(total_patients) FROM h) AS peer_rate FROM h),
l AS (SELECT *, 3 * sqrt(peer_rate * (100 - peer_rate) / total_patients) AS s FROM r)
SELECT *, greatest(0, peer_rate - s) AS lower_limit, least(100, peer_rate + s) AS upper_limit,
       CASE WHEN mortality_rate - least(100, peer_rate + s) > 1e-9 THEN 'high'
            WHEN greatest(0, peer_rate - s) - mortality_rate > 1e-9 THEN 'low' ELSE 'within' END AS position
FROM l
"""

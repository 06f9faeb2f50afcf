"""Mortality aggregates over the stay table.

All of them are grouped aggregates: Spark runs a partial aggregate in every
map task before the shuffle, so a hospital holding a large share of the stays
sends one partial row per task, never its raw rows. Date filters are written as
timestamp ranges so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import is_death, rate_2dp, rate_percent
from wardstat.functions.ordering import bounded_broadcast

H = "hospital_name"
ADMIT = "icu_admit_date"
DISCHARGE = "icu_discharge_date"
DISPOSITION = "icu_discharge_disposition"
EXPECTED = "expected_death_percentage"

DEFAULT_AS_OF = dt.date(2025, 11, 19)


def _measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(is_death(DISPOSITION)).alias("deaths"),
    )


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("mortality_rate", rate_2dp("deaths", "total_patients"))


def monthly_mortality(stays: DataFrame) -> DataFrame:
    """Stays, deaths and 2-dp rate per hospital and UTC discharge month, over all history.

    Open stays (no discharge) are left out; every other row counts, repeated
    rows included, and a NULL hospital is its own group.
    """
    discharged = stays.filter(F.col(DISCHARGE).isNotNull())
    grouped = discharged.groupBy(
        H,
        F.year(DISCHARGE).alias("year"),
        F.month(DISCHARGE).alias("month"),
    )
    return _with_rate(_measures(grouped))


def daily_mortality(stays: DataFrame, target_date: dt.date | str | None = None) -> DataFrame:
    """Stays, deaths and 2-dp rate per hospital for the stays discharged on one UTC day."""
    day = cal.as_date(target_date, DEFAULT_AS_OF)
    rows = stays.filter(cal.ts_in_days(DISCHARGE, day, day))
    out = _with_rate(_measures(rows.groupBy(H)))
    return out.select(H, cal.date_lit(day).alias("date"), "total_patients", "deaths", "mortality_rate")


def month_cohort(stays: DataFrame, year: int, month: int, as_of: dt.date | str | None = None) -> DataFrame:
    """Stays of one month: by admission in the month of ``as_of``, by discharge otherwise.

    The current month is still open, so its stays are counted when they start;
    a closed month counts the stays that ended in it. One stay can therefore
    count in one month by discharge and in another by admission.
    """
    day = cal.as_date(as_of, DEFAULT_AS_OF)
    idx = cal.month_idx(year, month)
    column = ADMIT if idx == cal.idx_of(day) else DISCHARGE
    return stays.filter(cal.ts_in_month(column, idx))


def month_mortality_all(
    stays: DataFrame, year: int | None = None, month: int | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Stays, deaths and 2-dp rate of every hospital for one month's cohort."""
    day = cal.as_date(as_of, DEFAULT_AS_OF)
    year = day.year if year is None else year
    month = day.month if month is None else month
    cohort = month_cohort(stays, year, month, day)
    out = _with_rate(_measures(cohort.groupBy(H)))
    return out.select(
        H,
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        "total_patients",
        "deaths",
        "mortality_rate",
    )


def month_mortality_one(
    stays: DataFrame,
    hospital: str | None = None,
    year: int | None = None,
    month: int | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One month's cohort mortality, for one hospital when a name is given (else all)."""
    if hospital:
        stays = stays.filter(F.col(H) == F.lit(hospital))
    return month_mortality_all(stays, year, month, as_of)


def daily_to_monthly(daily: DataFrame, monthly: DataFrame, month_end: dt.date | str | None = None) -> DataFrame:
    """Sum stored daily rows from the 1st of a month to ``month_end`` into monthly totals.

    Only hospitals that already have a stored monthly row take part; the rate
    is recomputed from the sums, unrounded, and is 0 when there are no stays.
    """
    day = cal.as_date(month_end, dt.date(2025, 10, 31))
    first = day.replace(day=1)
    rows = daily.filter(F.col("date").between(cal.date_lit(first), cal.date_lit(day)))
    known = monthly.select(H).distinct()
    rows = rows.join(known, H, "left_semi")
    out = rows.groupBy(H).agg(
        F.sum("total_patients").cast("long").alias("total_patients"),
        F.sum("deaths").cast("long").alias("deaths"),
    )
    return out.select(
        H,
        F.lit(day.year).cast("int").alias("year"),
        F.lit(day.month).cast("int").alias("month"),
        "total_patients",
        "deaths",
        rate_percent("deaths", "total_patients").alias("mortality_rate"),
    )


def expected_rate(stays: DataFrame) -> DataFrame:
    """One expected death fraction per hospital: the smallest non-NULL value of its stays.

    The fraction is meant to be constant per hospital; taking the least value
    makes the choice deterministic where a feed carries two values.
    """
    rows = stays.filter(F.col(H).isNotNull() & F.col(EXPECTED).isNotNull())
    return rows.groupBy(H).agg(F.min(EXPECTED).alias(EXPECTED))


def daily_admissions(stays: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """ICU admissions per hospital and UTC admission day, for days in [start, end]."""
    first = cal.as_date(start, dt.date(2025, 11, 1))
    last = cal.as_date(end, DEFAULT_AS_OF)
    rows = stays.filter(cal.ts_in_days(ADMIT, first, last))
    return rows.groupBy(H, F.to_date(ADMIT).alias("date")).agg(F.count(F.lit(1)).alias("admissions"))


def disposition_classes(stays: DataFrame) -> DataFrame:
    """Every distinct disposition text, its row count and whether the death rule counts it."""
    out = stays.groupBy(F.col(DISPOSITION).alias("disposition")).agg(F.count(F.lit(1)).alias("n_rows"))
    return out.withColumn("is_death", is_death("disposition"))


def stays_preview(stays: DataFrame, n: int = 1000) -> DataFrame:
    """Five identifying columns of any ``n`` stay rows."""
    return stays.select("patient_id", "cpmrn", "encounters", H, DISPOSITION).limit(n)


def stays_for_hospitals(stays: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every stay row of the listed hospitals (exact names), repeated rows kept.

    A left semi join: a name listed twice does not double rows, and a NULL
    name never matches. The list is broadcast when a count proves it small;
    otherwise the join shuffles and adaptive execution splits a hot hospital.
    """
    names = hospitals.select(H).filter(F.col(H).isNotNull()).distinct()
    return stays.join(bounded_broadcast(names), H, "left_semi").select(*stays.columns)


def monthly_smr(monthly: DataFrame, expected: DataFrame) -> DataFrame:
    """Standardized mortality ratio of every stored month: (rate / 100) / expected fraction.

    ``expected`` is the output of :func:`expected_rate`, one row per hospital.
    The ratio is NULL unless the fraction is positive and the rate is known.
    """
    joined = monthly.select(H, "year", "month", "mortality_rate").join(expected, H, "left")
    e = F.col(EXPECTED)
    smr = F.when(e > 0, F.col("mortality_rate") / F.lit(100.0) / e)
    return joined.select(H, "year", "month", "mortality_rate", e.alias("expected"), smr.alias("smr"))


def mortality_totals(stays: DataFrame) -> DataFrame:
    """Stays, distinct patients, deaths and mortality at every level from all stays down to one hospital's month.

    The stays are summed up per patient, hospital and month first. Of a patient's sums that belong to one group of a
    level, only the first counts the patient. These counts add up, so the levels are made from one row per hospital and month.
    """
    year, month = F.year(DISCHARGE).alias("year"), F.month(DISCHARGE).alias("month")
    sums = (
        stays.filter(F.col(DISCHARGE).isNotNull())
        .groupBy(H, year, month, "patient_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_death(DISPOSITION)).alias("died"))
    )
    h, y, m = F.col(H), F.col("year"), F.col("month")
    levels = {"all": [], "year": [y], "month": [y, m], "hospital": [h], "hospital_year": [h, y], "hospital_month": [h, y, m]}

    def is_first(level: str):
        order = [y, m] if level in ("year", "month") else [h, y, m]  # keeps the rows of a group together
        group = F.struct(F.lit(level), *levels[level])
        return ~F.lag(group).over(Window.partitionBy("patient_id").orderBy(*order)).eqNullSafe(group)

    counted = sums.select(H, "year", "month", "n", "died", *[is_first(level).alias(f"in_{level}") for level in levels])
    months = counted.groupBy(H, "year", "month").agg(F.sum("n").alias("n"), F.sum("died").alias("died"), *[F.count_if(f"in_{level}").alias(f"in_{level}") for level in levels])
    unused = {name: sum(bit for column, bit in ((h, 4), (y, 2), (m, 1)) if not any(column is c for c in used)) for name, used in levels.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for name, bits in unused.items() for x in (bits, name)]), F.grouping_id().cast("int"))
    totals = months.groupingSets(list(levels.values()), h, y, m).agg(
        level.alias("level"), F.sum("n").alias("total_patients"), F.sum("died").alias("deaths"), *[F.sum(f"in_{name}").alias(f"in_{name}") for name in levels]
    )
    patients = F.coalesce(*[F.when(F.col("level") == name, F.col(f"in_{name}")) for name in levels], F.lit(0)).alias("patients")
    rate = rate_2dp("deaths", "total_patients").alias("mortality_rate")
    return totals.filter("total_patients > 0").select("level", H, "year", "month", "total_patients", patients, "deaths", rate)


# Reference SQL (DuckDB) for the stay aggregates, with the default arguments.
# Timestamps are turned into UTC wall time first, so the session zone does not matter.

MONTHLY_MORTALITY_SQL = """
SELECT hospital_name,
       CAST(year(timezone('UTC', icu_discharge_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', icu_discharge_date)) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS total_patients,
       CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS deaths,
       round_even(CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS DOUBLE)
                  / count(*) * 100 * 100, 0) / 100 AS mortality_rate
FROM icu_stays
WHERE icu_discharge_date IS NOT NULL
GROUP BY ALL
"""

DAILY_MORTALITY_SQL = """
SELECT hospital_name, DATE '2025-11-19' AS date,
       CAST(count(*) AS BIGINT) AS total_patients,
       CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS deaths,
       round_even(CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS DOUBLE)
                  / count(*) * 100 * 100, 0) / 100 AS mortality_rate
FROM icu_stays
WHERE CAST(timezone('UTC', icu_discharge_date) AS DATE) = DATE '2025-11-19'
GROUP BY hospital_name
"""

MONTH_MORTALITY_ALL_SQL = """
SELECT hospital_name, 2025 AS year, 11 AS month,
       CAST(count(*) AS BIGINT) AS total_patients,
       CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS BIGINT) AS deaths,
       round_even(CAST(count(*) FILTER (WHERE coalesce(contains(lower(icu_discharge_disposition), 'death'), false)) AS DOUBLE)
                  / count(*) * 100 * 100, 0) / 100 AS mortality_rate
FROM icu_stays
WHERE timezone('UTC', icu_admit_date) >= TIMESTAMP '2025-11-01'
  AND timezone('UTC', icu_admit_date) < TIMESTAMP '2025-12-01'
GROUP BY hospital_name
"""

DAILY_TO_MONTHLY_SQL = """
SELECT d.hospital_name, 2025 AS year, 10 AS month,
       CAST(sum(d.total_patients) AS BIGINT) AS total_patients,
       CAST(sum(d.deaths) AS BIGINT) AS deaths,
       coalesce(CAST(sum(d.deaths) AS DOUBLE) / nullif(sum(d.total_patients), 0) * 100, 0.0) AS mortality_rate
FROM daily_cache d
WHERE d.date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
  AND d.hospital_name IN (SELECT hospital_name FROM monthly_cache)
GROUP BY d.hospital_name
"""

EXPECTED_RATE_SQL = """
SELECT hospital_name, min(expected_death_percentage) AS expected_death_percentage
FROM icu_stays
WHERE hospital_name IS NOT NULL AND expected_death_percentage IS NOT NULL
GROUP BY hospital_name
"""

DAILY_ADMISSIONS_SQL = """
SELECT hospital_name, CAST(timezone('UTC', icu_admit_date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS admissions
FROM icu_stays
WHERE CAST(timezone('UTC', icu_admit_date) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-19'
GROUP BY ALL
"""

DISPOSITION_CLASSES_SQL = """
SELECT icu_discharge_disposition AS disposition, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(contains(lower(icu_discharge_disposition), 'death'), false) AS is_death
FROM icu_stays
GROUP BY icu_discharge_disposition
"""

MONTHLY_SMR_SQL = """
WITH e AS (
  SELECT hospital_name, min(expected_death_percentage) AS expected
  FROM icu_stays
  WHERE hospital_name IS NOT NULL AND expected_death_percentage IS NOT NULL
  GROUP BY hospital_name
)
SELECT m.hospital_name, m.year, m.month, m.mortality_rate, e.expected,
       CASE WHEN e.expected > 0 THEN m.mortality_rate / 100.0 / e.expected END AS smr
FROM monthly_cache m LEFT JOIN e USING (hospital_name)
"""

STAYS_FOR_HOSPITALS_SQL = """
SELECT * FROM icu_stays WHERE hospital_name IN (SELECT hospital_name FROM monthly_cache)
"""

MORTALITY_TOTALS_SQL = """
WITH s AS (
  SELECT hospital_name, patient_id, CAST(year(timezone('UTC', icu_discharge_date)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', icu_discharge_date)) AS INTEGER) AS month, coalesce(contains(lower(icu_discharge_disposition), 'death'), false) AS died
  FROM icu_stays WHERE icu_discharge_date IS NOT NULL)
SELECT CASE grouping(hospital_name, year, month) WHEN 7 THEN 'all' WHEN 5 THEN 'year' WHEN 4 THEN 'month' WHEN 3 THEN 'hospital' WHEN 1 THEN 'hospital_year' ELSE 'hospital_month' END AS level,
       hospital_name, year, month, count(*) AS total_patients, count(DISTINCT patient_id) AS patients, count(*) FILTER (WHERE died) AS deaths,
       round_even(count(*) FILTER (WHERE died) / count(*) * 100 * 100, 0) / 100 AS mortality_rate
FROM s GROUP BY GROUPING SETS ((), (year), (year, month), (hospital_name), (hospital_name, year), (hospital_name, year, month)) HAVING count(*) > 0
"""

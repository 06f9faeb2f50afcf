"""Hospitals whose deaths changed most between two stored months.

The class of a change depends on deaths only: a hospital whose deaths fell
by the threshold "improved" even if its rate rose. Reports leave out the
site's exclusion list (exact names) and children's units (names containing
"child" in any case).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import fixed2, month_index
from wardstat.functions.ordering import bounded_broadcast

H = "hospital_name"
CHILD_MARK = "child"


def hospital_exclusion(monthly: DataFrame, exclusions: DataFrame, mark: str = CHILD_MARK) -> DataFrame:
    """Each stored hospital with whether reports leave it out, and why ('list' or 'child')."""
    listed = exclusions.select(H).distinct().withColumn("_listed", F.lit(True))
    names = monthly.select(H).distinct().join(bounded_broadcast(listed), H, "left")
    reason = F.when(F.col("_listed"), "list").when(F.lower(F.col(H)).contains(mark), "child")
    return names.select(H, reason.isNotNull().alias("excluded"), reason.alias("reason"))


def report_hospitals(df: DataFrame, exclusions: DataFrame, mark: str = CHILD_MARK) -> DataFrame:
    """Drop listed hospitals and children's units from ``df``."""
    listed = exclusions.select(H).distinct()
    kept = df.filter(~F.coalesce(F.lower(F.col(H)).contains(mark), F.lit(False)))
    return kept.join(bounded_broadcast(listed), H, "left_anti")


def month_pair(monthly: DataFrame, a: str = "2025-09", b: str = "2025-10") -> DataFrame:
    """Two stored months side by side, for hospitals that have both."""
    ia, ib = cal.parse_month(a), cal.parse_month(b)
    years = monthly.filter(F.col("year").isin(ia // 12, ib // 12))  # prunes the scan
    rows = years.withColumn("_m", month_index("year", "month")).filter(F.col("_m").isin(ia, ib))

    def pick(i, c):
        return F.max(F.when(F.col("_m") == i, F.col(c)))

    pairs = rows.groupBy(H).agg(
        F.max((F.col("_m") == ia).cast("int")).alias("_has_a"),
        F.max((F.col("_m") == ib).cast("int")).alias("_has_b"),
        pick(ia, "total_patients").alias("a_total"),
        pick(ia, "deaths").alias("a_deaths"),
        pick(ia, "mortality_rate").alias("a_rate"),
        pick(ib, "total_patients").alias("b_total"),
        pick(ib, "deaths").alias("b_deaths"),
        pick(ib, "mortality_rate").alias("b_rate"),
    )
    both = pairs.filter((F.col("_has_a") == 1) & (F.col("_has_b") == 1))
    return both.select(H, "a_total", "a_deaths", "a_rate", "b_total", "b_deaths", "b_rate")


def _classified(pairs: DataFrame, t: int) -> DataFrame:
    d = (F.col("b_deaths") - F.col("a_deaths")).cast("long")
    return (
        pairs.withColumn("death_difference", d)
        .withColumn("rate_difference", F.col("b_rate") - F.col("a_rate"))
        .withColumn("change_magnitude", F.abs(d))
        .withColumn(
            "direction",
            F.when(d >= F.lit(t), "worsened").when(d <= F.lit(-t), "improved"),
        )
    )


def death_change(monthly: DataFrame, a: str = "2025-09", b: str = "2025-10", t: int = 2) -> DataFrame:
    """Change in stored deaths from month a to b per hospital, classed worsened / improved / NULL."""
    out = _classified(month_pair(monthly, a, b), t)
    return out.select(H, "death_difference", "rate_difference", "change_magnitude", "direction")


def _top(classified: DataFrame, k: int) -> DataFrame:
    """The k largest changes per direction, ties by name; Spark keeps only k rows per task before the shuffle."""
    w = Window.partitionBy("direction").orderBy(F.col("change_magnitude").desc(), F.col(H).asc())
    ranked = classified.filter(F.col("direction").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def top_movers(
    monthly: DataFrame, exclusions: DataFrame, a: str = "2025-09", b: str = "2025-10", t: int = 2, k: int = 5
) -> DataFrame:
    """The k largest rises and k largest falls in stored deaths between two months."""
    pairs = report_hospitals(month_pair(monthly, a, b), exclusions)
    top = _top(_classified(pairs, t), k)
    return top.select("direction", "rank", H, "death_difference", "rate_difference")


def complete_hospitals(monthly: DataFrame, year: int = 2025, months=range(5, 11)) -> DataFrame:
    """Hospitals with a stored row in every required month of ``year``."""
    months = sorted(set(months))
    rows = monthly.filter((F.col("year") == year) & F.col("month").isin(months))
    counted = rows.groupBy(H).agg(F.count_distinct("month").alias("_n"))
    return counted.filter(F.col("_n") == len(months)).select(H, F.lit(len(months)).cast("int").alias("n_months"))


def movers_report(
    monthly: DataFrame,
    exclusions: DataFrame,
    year: int = 2025,
    first: int = 5,
    last: int = 10,
    a: int = 9,
    b: int = 10,
    t: int = 2,
    k: int = 5,
) -> DataFrame:
    """Top movers between months a and b among hospitals complete over first..last of ``year``.

    Each kept hospital carries maps from month number to its stored rate and
    deaths over the whole range.
    """
    months = list(range(first, last + 1))
    complete = complete_hospitals(monthly, year, months).select(H)
    in_range = monthly.filter((F.col("year") == year) & F.col("month").isin(months))
    in_range = report_hospitals(in_range.join(complete, H, "left_semi"), exclusions)
    pairs = month_pair(in_range, f"{year}-{a:02d}", f"{year}-{b:02d}")
    top = _top(_classified(pairs, t), k)
    maps = in_range.groupBy(H).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "mortality_rate"))).alias("monthly_rates"),
        F.map_from_entries(F.collect_list(F.struct("month", "deaths"))).alias("monthly_deaths"),
    )
    out = top.join(maps, H)
    return out.select(
        "direction",
        "rank",
        H,
        F.col("a_deaths"),
        F.col("a_rate"),
        F.col("b_deaths"),
        F.col("b_rate"),
        "death_difference",
        "rate_difference",
        "change_magnitude",
        F.col("monthly_rates").cast("map<int,double>"),
        F.col("monthly_deaths").cast("map<int,bigint>"),
    )


def change_summary(
    monthly: DataFrame, exclusions: DataFrame, a: str = "2025-09", b: str = "2025-10", t: int = 2
) -> DataFrame:
    """Per direction: count and mean, largest and smallest |change|; plus a 'total' row.

    One global aggregate (partial per task, one final row) feeds a ``stack``
    into three rows, so empty directions still appear.
    """
    pairs = report_hospitals(month_pair(monthly, a, b), exclusions)
    c = _classified(pairs, t)

    def stats(direction: str):
        mag = F.when(F.col("direction") == direction, F.col("change_magnitude"))
        return [
            F.count(mag).alias(f"{direction}_n"),
            F.avg(mag).alias(f"{direction}_mean"),
            F.max(mag).alias(f"{direction}_max"),
            F.min(mag).alias(f"{direction}_min"),
        ]

    one = c.agg(*stats("worsened"), *stats("improved"))
    return one.select(
        F.expr(
            "stack(3,"
            " 'worsened', worsened_n, worsened_mean, worsened_max, worsened_min,"
            " 'improved', improved_n, improved_mean, improved_max, improved_min,"
            " 'total', worsened_n + improved_n, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT))"
            " AS (direction, n_hospitals, mean_change, max_change, min_change)"
        )
    ).select(
        "direction",
        F.col("n_hospitals").cast("long"),
        F.col("mean_change").cast("double"),
        F.col("max_change").cast("long"),
        F.col("min_change").cast("long"),
    )


def month_pivot(monthly: DataFrame, year: int = 2025, months=range(5, 11)) -> DataFrame:
    """Hospital by month table of 'rate% (deaths)' text cells, one column mMM per month.

    A month without a row reads '0.00% (0)' and a NULL rate 'nan% (deaths)'.
    """
    months = list(months)
    rows = monthly.filter((F.col("year") == year) & F.col("month").isin(months))

    def cell(m: int):
        here = F.col("month") == m
        present = F.max(here.cast("int")) == 1
        rate = F.max(F.when(here, F.col("mortality_rate")))
        deaths = F.max(F.when(here, F.col("deaths")))
        rate_text = F.coalesce(fixed2(rate), F.lit("nan"))
        text = F.concat(rate_text, F.lit("% ("), deaths.cast("string"), F.lit(")"))
        return F.when(present, text).otherwise(F.lit("0.00% (0)")).alias(f"m{m:02d}")

    return rows.groupBy(H).agg(*[cell(m) for m in months])


_EXCLUDED = "hospital_name NOT IN (SELECT hospital_name FROM exclusion_list) AND NOT contains(lower(hospital_name), 'child')"
_PAIR = """
  SELECT a.hospital_name, a.total_patients AS a_total, a.deaths AS a_deaths, a.mortality_rate AS a_rate,
         b.total_patients AS b_total, b.deaths AS b_deaths, b.mortality_rate AS b_rate
  FROM monthly_cache a JOIN monthly_cache b ON a.hospital_name = b.hospital_name
  WHERE a.year = 2025 AND a.month = 9 AND b.year = 2025 AND b.month = 10
"""
_CLASSED = f"""
  SELECT *, CAST(b_deaths - a_deaths AS BIGINT) AS death_difference, b_rate - a_rate AS rate_difference,
         CAST(abs(b_deaths - a_deaths) AS BIGINT) AS change_magnitude,
         CASE WHEN b_deaths - a_deaths >= 2 THEN 'worsened' WHEN b_deaths - a_deaths <= -2 THEN 'improved' END AS direction
  FROM ({_PAIR})
"""

# Reference SQL (DuckDB) with the default arguments.
MONTH_PAIR_SQL = _PAIR
DEATH_CHANGE_SQL = f"SELECT hospital_name, death_difference, rate_difference, change_magnitude, direction FROM ({_CLASSED})"
TOP_MOVERS_SQL = f"""
SELECT direction, CAST(rank AS INTEGER) AS rank, hospital_name, death_difference, rate_difference FROM (
  SELECT *, row_number() OVER (PARTITION BY direction ORDER BY change_magnitude DESC, hospital_name) AS rank
  FROM ({_CLASSED}) WHERE direction IS NOT NULL AND {_EXCLUDED})
WHERE rank <= 5
"""
COMPLETE_HOSPITALS_SQL = """
SELECT hospital_name, 6 AS n_months FROM monthly_cache
WHERE year = 2025 AND month BETWEEN 5 AND 10
GROUP BY hospital_name HAVING count(DISTINCT month) = 6
"""
HOSPITAL_EXCLUSION_SQL = """
SELECT hospital_name, reason IS NOT NULL AS excluded, reason FROM (
  SELECT hospital_name,
         CASE WHEN hospital_name IN (SELECT hospital_name FROM exclusion_list) THEN 'list'
              WHEN contains(lower(hospital_name), 'child') THEN 'child' END AS reason
  FROM (SELECT DISTINCT hospital_name FROM monthly_cache))
"""
CHANGE_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM ({_CLASSED}) WHERE {_EXCLUDED}),
d AS (SELECT * FROM (VALUES ('worsened'), ('improved')) v(direction))
SELECT d.direction, CAST(count(c.change_magnitude) AS BIGINT) AS n_hospitals, avg(c.change_magnitude) AS mean_change,
       CAST(max(c.change_magnitude) AS BIGINT) AS max_change, CAST(min(c.change_magnitude) AS BIGINT) AS min_change
FROM d LEFT JOIN c USING (direction) GROUP BY d.direction
UNION ALL
SELECT 'total', CAST(count(*) AS BIGINT), NULL, NULL, NULL FROM c WHERE direction IS NOT NULL
"""
MONTH_PIVOT_SQL = """
SELECT hospital_name,
""" + ",\n".join(
    f"  coalesce(max(CASE WHEN month = {m} THEN coalesce(printf('%.2f', mortality_rate), 'nan') || '% (' || deaths || ')' END), '0.00% (0)') AS m{m:02d}"
    for m in range(5, 11)
) + """
FROM monthly_cache WHERE year = 2025 AND month BETWEEN 5 AND 10 GROUP BY hospital_name
"""
MOVERS_REPORT_SQL = f"""
WITH complete AS (
  SELECT hospital_name FROM monthly_cache WHERE year = 2025 AND month BETWEEN 5 AND 10
  GROUP BY hospital_name HAVING count(DISTINCT month) = 6),
c AS (SELECT * FROM ({_CLASSED}) WHERE {_EXCLUDED} AND hospital_name IN (SELECT hospital_name FROM complete)
      AND direction IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY change_magnitude DESC, hospital_name) AS rank FROM c),
maps AS (
  SELECT hospital_name, map_from_entries(list((month, mortality_rate))) AS monthly_rates,
         map_from_entries(list((month, deaths))) AS monthly_deaths
  FROM monthly_cache WHERE year = 2025 AND month BETWEEN 5 AND 10 GROUP BY hospital_name)
SELECT direction, CAST(rank AS INTEGER) AS rank, hospital_name, a_deaths, a_rate, b_deaths, b_rate,
       death_difference, rate_difference, change_magnitude, monthly_rates, monthly_deaths
FROM r JOIN maps USING (hospital_name) WHERE rank <= 5
"""

"""Stays merged into what they stand for: distinct stays without copies, and episodes of a patient's care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import is_death
from wardstat.operators.mortality import ADMIT, DEFAULT_AS_OF, DISCHARGE, DISPOSITION
from wardstat.sources import schemas

H = "hospital_name"
STAY_COLUMNS = [f.name for f in schemas.STAYS.fields if f.name != "loaded_at"]


def distinct_stays(stays: DataFrame) -> DataFrame:
    """One row per stay: rows that agree in every column but ``loaded_at`` are copies."""
    return stays.groupBy(*STAY_COLUMNS).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("n_rows")
    )


def icu_episodes(stays: DataFrame, as_of=None, gap: int = 1) -> DataFrame:
    """Join a patient's stays into episodes: a stay that starts at most ``gap`` days after all before it have ended goes on with them.

    Rows of a patient with the same days are merged first, so copies are never sorted.
    """
    as_of = cal.as_date(as_of, DEFAULT_AS_OF)
    facts = stays.withColumns({"_died": is_death(DISPOSITION), "_open": F.col(DISCHARGE).isNull()}).filter(F.col(ADMIT).isNotNull())
    days = facts.withColumns({"first_day": F.to_date(ADMIT), "last_day": F.coalesce(F.to_date(DISCHARGE), cal.date_lit(as_of))})
    merged = (
        days.filter("first_day <= last_day")
        .groupBy("patient_id", "first_day", "last_day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set(H).alias("hospitals"), F.max("_died").alias("died"), F.max("_open").alias("is_open"))
    )
    by_time = Window.partitionBy("patient_id").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("first_day", reached) > gap, F.lit(True)).cast("int")
    episodes = (
        merged.withColumn("_begins", begins)
        .withColumn("episode", F.sum("_begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("n_rows").alias("n_rows"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hospitals")))).alias("hospitals"),
            F.max("died").alias("died"),
            F.max("is_open").alias("is_open"),
        )
    )
    following = F.lead("first_day").over(Window.partitionBy("patient_id").orderBy("episode"))
    return episodes.withColumn("days_to_next", F.datediff(following, "last_day"))


# Reference SQL (DuckDB) with the default arguments.
DISTINCT_SOUND_STAYS_SQL = """
SELECT patient_id, cpmrn, encounters, hospital_name, icu_admit_date, icu_discharge_date, icu_discharge_disposition, expected_death_percentage,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS n_rows
FROM icu_stays
WHERE hospital_name IS NOT NULL AND icu_admit_date IS NOT NULL AND coalesce(icu_discharge_date >= icu_admit_date, true)
  AND coalesce(expected_death_percentage BETWEEN 0 AND 1, true)
GROUP BY ALL
"""

ICU_EPISODES_SQL = """
WITH r AS (
  SELECT patient_id, hospital_name, CAST(timezone('UTC', icu_admit_date) AS DATE) AS a,
         coalesce(CAST(timezone('UTC', icu_discharge_date) AS DATE), DATE '2025-11-19') AS z, icu_discharge_date IS NULL AS o,
         coalesce(contains(lower(icu_discharge_disposition), 'death'), false) AS d
  FROM icu_stays WHERE icu_admit_date IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY a, z) AS i FROM r WHERE a <= z),
b AS (SELECT *, coalesce(a - max(z) OVER (PARTITION BY patient_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1, true) AS begins FROM s),
e AS (SELECT *, sum(begins::INT) OVER (PARTITION BY patient_id ORDER BY i) AS episode FROM b),
g AS (SELECT patient_id, CAST(episode AS INTEGER) AS episode, min(a) AS first_day, max(z) AS last_day, count(*) AS n_rows,
             list_sort(coalesce(list(DISTINCT hospital_name) FILTER (WHERE hospital_name IS NOT NULL), [])) AS hospitals, bool_or(d) AS died, bool_or(o) AS is_open
      FROM e GROUP BY patient_id, episode)
SELECT *, CAST(lead(first_day) OVER (PARTITION BY patient_id ORDER BY episode) - last_day AS INTEGER) AS days_to_next FROM g
"""

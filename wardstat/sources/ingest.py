"""Typed reading of raw stay files, with a soundness check per row."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.columns import is_death
from wardstat.sources import schemas

log = logging.getLogger(__name__)

# Problems a stay row can have, in the order they are checked; a row is named
# after the first that applies.
PROBLEMS = ("no_hospital", "no_admit", "ends_before_start", "bad_expected")


def read_stays(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read stay files with the declared schema.

    Timestamps stored with or without a time zone both read as UTC instants
    (the session time zone is UTC); columns missing from a file read as NULL.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schemas.STAYS).parquet(*paths)


def stay_problem() -> Column:
    """The first problem of a stay row; NULL for a sound one."""
    admit, discharge = F.col("icu_admit_date"), F.col("icu_discharge_date")
    e = F.col("expected_death_percentage")
    return (
        F.when(F.col("hospital_name").isNull(), "no_hospital")
        .when(admit.isNull(), "no_admit")
        .when(discharge < admit, "ends_before_start")
        .when((e < 0) | (e > 1), "bad_expected")
    )


def flag_stays(stays: DataFrame) -> DataFrame:
    """Add is_death, is_open and the first problem of each row (NULL for a sound row).

    Every row is kept, unsound ones included; text is passed through as stored.
    """
    cols = [f.name for f in schemas.STAYS.fields if f.name != "loaded_at"]
    return stays.select(
        *cols,
        is_death("icu_discharge_disposition").alias("is_death"),
        F.col("icu_discharge_date").isNull().alias("is_open"),
        stay_problem().alias("problem"),
    )


def ingest_stays(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed and flagged stay rows from raw files. The number of rows per problem goes to the log."""
    rows = flag_stays(read_stays(spark, paths))
    for r in problem_counts(rows).orderBy("problem").collect():  # five rows at most
        log.info("%s: %d stay rows", r["problem"] or "sound", r["n_rows"])
    return rows


def problem_counts(flagged: DataFrame) -> DataFrame:
    """Number of rows per problem (NULL for sound rows)."""
    return flagged.groupBy("problem").agg(F.count(F.lit(1)).alias("n_rows"))


# Reference SQL (DuckDB) for the flagged rows.
STAYS_INGEST_SQL = """
SELECT patient_id, cpmrn, encounters, hospital_name, icu_admit_date, icu_discharge_date,
       icu_discharge_disposition, expected_death_percentage,
       coalesce(contains(lower(icu_discharge_disposition), 'death'), false) AS is_death,
       icu_discharge_date IS NULL AS is_open,
       CASE WHEN hospital_name IS NULL THEN 'no_hospital'
            WHEN icu_admit_date IS NULL THEN 'no_admit'
            WHEN icu_discharge_date < icu_admit_date THEN 'ends_before_start'
            WHEN expected_death_percentage < 0 OR expected_death_percentage > 1 THEN 'bad_expected' END AS problem
FROM icu_stays
"""

STAY_PROBLEMS_SQL = f"SELECT problem, CAST(count(*) AS BIGINT) AS n_rows FROM ({STAYS_INGEST_SQL}) GROUP BY problem"

"""Declared schemas of the stay table and of the stored aggregate tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

H = "hospital_name"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One row per ICU stay as the warehouse holds it; no column is a stay key.
STAYS = _schema(
    ("patient_id", StringType()),
    ("cpmrn", StringType()),
    ("encounters", LongType()),
    (H, StringType()),
    ("icu_admit_date", TimestampType()),
    ("icu_discharge_date", TimestampType()),
    ("icu_discharge_disposition", StringType()),
    ("expected_death_percentage", DoubleType()),
    ("loaded_at", TimestampType()),
)

# Stored monthly aggregates, key (hospital_name, year, month).
MONTHLY = _schema(
    (H, StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("total_patients", LongType()),
    ("deaths", LongType()),
    ("mortality_rate", DoubleType()),
    ("created_at", TimestampType()),
)

# Stored daily aggregates, key (hospital_name, date).
DAILY = _schema(
    (H, StringType()),
    ("date", DateType()),
    ("total_patients", LongType()),
    ("deaths", LongType()),
    ("mortality_rate", DoubleType()),
    ("created_at", TimestampType()),
)

# Stored control limits, key hospital_name.
LIMITS = _schema(
    (H, StringType()),
    ("avg_mortality_rate", DoubleType()),
    ("std_deviation", DoubleType()),
    ("threshold_3sd", DoubleType()),
    ("last_updated", TimestampType()),
)

# Stored daily patient bed days, key (hospital_name, date).
BED_DAYS = _schema(
    (H, StringType()),
    ("date", DateType()),
    ("total_pbd", LongType()),
    ("created_at", TimestampType()),
)

# Site list of hospitals left out of reports; entries compare exactly.
EXCLUSIONS = _schema(
    (H, StringType()),
    ("reason", StringType()),
    ("added_on", DateType()),
)

MEASURES = ["total_patients", "deaths", "mortality_rate"]

"""Aggregates, limits, bed days, movers, summaries and table reads with their standard arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.functions.ordering import with_position
from wardstat.jobs import patients
from wardstat.operators import alerts, audits, census, episodes, expectation, forecasts, levels, limits, messages, movers, mortality, summaries
from wardstat.session import run_dir, use_utc
from wardstat.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(use_utc(spark), tables_dir)


# Stay aggregates


def monthly_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.monthly_mortality(_t(spark, tables_dir).stays())


def daily_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.daily_mortality(_t(spark, tables_dir).stays())


def month_mortality_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.month_mortality_all(_t(spark, tables_dir).stays())


def month_mortality_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.month_mortality_one(_t(spark, tables_dir).stays())


def daily_to_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mortality.daily_to_monthly(t.daily(), t.monthly())


def expected_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.expected_rate(_t(spark, tables_dir).stays())


def daily_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.daily_admissions(_t(spark, tables_dir).stays())


def disposition_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.disposition_classes(_t(spark, tables_dir).stays())


def stays_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.stays_preview(_t(spark, tables_dir).stays())


def monthly_smr(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mortality.monthly_smr(t.monthly(), mortality.expected_rate(t.stays()))


def stays_for_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mortality.stays_for_hospitals(t.stays(), t.monthly().select("hospital_name"))


# Bed days


def bed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.bed_days(_t(spark, tables_dir).stays())


def bed_days_per_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.census(_t(spark, tables_dir).stays())


def bed_day_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.bed_day_spans(_t(spark, tables_dir).stays())


# Control limits


def hospital_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limits.hospital_statistics(_t(spark, tables_dir).monthly())


def range_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limits.range_statistics(_t(spark, tables_dir).monthly())


def series_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limits.series_breaches(_t(spark, tables_dir).monthly())


def daily_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return limits.daily_breaches(t.daily(), t.limits())


def hospital_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limits.hospital_series(_t(spark, tables_dir).monthly())


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = limits.monthly_series(_t(spark, tables_dir).monthly(), start="2024-11-19", end="2025-11-19")
    out = with_position(rows, ["hospital_name", "period"])
    return out.select(
        "seq", "hospital_name", "year", "month", "total_patients", "deaths", "mortality_rate", "period", "month_name", "label"
    )


# Movers


def month_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movers.month_pair(_t(spark, tables_dir).monthly())


def death_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movers.death_change(_t(spark, tables_dir).monthly())


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return movers.top_movers(t.monthly(), t.exclusions())


def complete_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movers.complete_hospitals(_t(spark, tables_dir).monthly())


def hospital_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return movers.hospital_exclusion(t.monthly(), t.exclusions())


def movers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return movers.movers_report(t.monthly(), t.exclusions())


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return movers.change_summary(t.monthly(), t.exclusions())


def month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movers.month_pivot(_t(spark, tables_dir).monthly())


# Summaries and reads


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.coverage_summary(_t(spark, tables_dir).monthly())


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return summaries.alert_summary(alerts.evaluate_models(t.monthly(), t.stays()))


def hospital_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.hospital_list(_t(spark, tables_dir).monthly())


def monthly_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_read(_t(spark, tables_dir).monthly())


def daily_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_read(_t(spark, tables_dir).daily())


def statistics_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.statistics_read(_t(spark, tables_dir).limits())


def bed_days_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.bed_days_read(_t(spark, tables_dir).bed_days())


def gate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.gate_audit(_t(spark, tables_dir).monthly())


# Checks and comparisons


def hospital_bed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hospital's bed days of the last 180 days, for stays that began by the end of October 2025."""
    return census.hospital_bed_days(_t(spark, tables_dir).stays(), "Northgate Meridian Medical Center", end="2025-10-31")


def monthly_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.monthly_rollup_check(t.monthly(), t.daily())


def hospital_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.hospital_name_audit(t.stays(), t.monthly(), t.exclusions())


def peer_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return expectation.peer_funnel(t.monthly(), t.exclusions())


def mortality_cusum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expectation.mortality_cusum(_t(spark, tables_dir).stays())


def icu_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.icu_episodes(_t(spark, tables_dir).stays())


def mortality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.mortality_totals(_t(spark, tables_dir).stays())


def rolling_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered from summaries that are stored first, without reading the stays again."""
    return patients.rolling_patients(patients.write_patient_summaries(_t(spark, tables_dir).stays(), run_dir(spark, "patient-summaries")))


# Forecasts and levels


def month_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.month_nowcast(_t(spark, tables_dir).stays())


def stay_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.stay_curves(_t(spark, tables_dir).stays())


def bed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.bed_forecast(_t(spark, tables_dir).stays())


def controlled_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.controlled_alerts(_t(spark, tables_dir).monthly())


def steady_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.steady_rates(_t(spark, tables_dir).monthly())


def rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.rate_shifts(_t(spark, tables_dir).monthly())


def breach_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all limits are stored as a table first."""
    t, path = _t(spark, tables_dir), run_dir(spark, "limit-versions")
    versions = levels.limit_versions(t.monthly())
    versions.write.parquet(path)
    return levels.breaches_of_versions(t.daily(), spark.read.schema(versions.schema).parquet(path))

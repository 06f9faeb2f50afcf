"""Alert-model reports with their standard arguments (month of 2025-11-19)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators import alerts
from wardstat.session import use_utc
from wardstat.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(use_utc(spark), tables_dir)


def _model(spark: SparkSession, tables_dir: str, model_id: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.model_alerts(t.monthly(), t.stays(), model_id)


def model1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model1")


def model2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model2")


def model3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model3")


def model4(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model4")


def model5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model5")


def model6(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model6")


def model7(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model7")


def model8(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model8")


def model9(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model9")


def model10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model10")


def model11(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model11")


def model12(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model12")


def model13(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, "model13")


def model_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.evaluate_models(t.monthly(), t.stays())


def all_models_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.evaluate_models(t.monthly(), t.stays(), gated=True)


def model_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.model_audit(t.monthly(), t.stays())


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.backtest(t.monthly(), t.stays())


def recent_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.recent_baseline(_tables(spark, tables_dir).monthly())


def three_month_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.three_month_rates(_tables(spark, tables_dir).monthly())


def six_month_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.six_month_history(_tables(spark, tables_dir).monthly())


def previous_month_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.previous_month_deaths(_tables(spark, tables_dir).monthly())


def current_month_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.current_month_resolve(t.monthly(), t.stays())

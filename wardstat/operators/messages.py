"""Alert messages, exports and the gate audit.

Texts are built with Spark string functions on one row per alert, never as
one large string; a digest is a table of message rows (an outbox) that a
sender reads in rank order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import first_of_month, fixed2, fixed2_ties_up, month_index
from wardstat.operators.alerts import BY_ID, MODEL_LABELS
from wardstat.operators.limits import _limit_aggs, month_range
from wardstat.operators.mortality import DEFAULT_AS_OF

H = "hospital_name"


def gate_audit(monthly: DataFrame, as_of=None, min_increase: int = 2) -> DataFrame:
    """Deaths of P and P-1 for hospitals with both stored, and whether the gate drops them."""
    p = cal.idx_of(cal.as_date(as_of, DEFAULT_AS_OF))
    rows = monthly.withColumn("_m", month_index("year", "month")).filter(F.col("_m").isin(p, p - 1))
    pairs = rows.groupBy(H).agg(
        F.max((F.col("_m") == p).cast("int")).alias("_cur"),
        F.max((F.col("_m") == p - 1).cast("int")).alias("_prev"),
        F.max(F.when(F.col("_m") == p, F.col("deaths"))).alias("current_deaths"),
        F.max(F.when(F.col("_m") == p - 1, F.col("deaths"))).alias("previous_deaths"),
    )
    both = pairs.filter((F.col("_cur") == 1) & (F.col("_prev") == 1))
    inc = (F.col("current_deaths") - F.col("previous_deaths")).cast("long")
    return both.select(
        H,
        F.col("current_deaths").cast("long"),
        F.col("previous_deaths").cast("long"),
        inc.alias("increase"),
        (inc <= F.lit(min_increase)).alias("excluded"),
    )


def results_json(monthly: DataFrame, start="2024-11-19", end="2025-11-19") -> DataFrame:
    """One JSON record per hospital: its stored monthly series in range and the series' limit."""
    rows = month_range(monthly, start, end)
    point = F.struct(
        F.date_format(first_of_month("year", "month"), "yyyy-MM-dd").alias("date"),
        F.col("year"),
        F.col("month"),
        F.col("total_patients"),
        F.col("deaths"),
        F.col("mortality_rate"),
    )
    per_hospital = rows.groupBy(H).agg(
        F.sort_array(F.collect_list(point)).alias("monthly_data"),
        F.struct(*_limit_aggs()).alias("statistics"),
    )
    body = F.struct("monthly_data", "statistics")
    return per_hospital.select(H, F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


NO_RATE = "no rate"


def _rate_text(rate: Column | str, name: str = "") -> Column:
    """A rate after its name, or that there is none."""
    return F.coalesce(F.concat(F.lit(name), fixed2(rate), F.lit("%")), F.lit(NO_RATE))


def _history_text(history: Column) -> Column:
    """Each month with its rate, a missing rate included."""
    return F.array_join(F.transform(history, lambda x: F.concat(x["period"], F.lit(" "), _rate_text(x["mortality_rate"]))), ", ")


def _threshold_text(model_id: str) -> Column:
    unit = BY_ID[model_id].unit
    return F.concat(fixed2("threshold"), F.lit(unit))


def _value_text(model_id: str) -> Column:
    """The measure that the model compares with its threshold."""
    metric = BY_ID[model_id].metric
    if metric == "deaths":
        return F.concat(F.col("deaths").cast("string"), F.lit(" deaths"))
    if metric == "smr":
        return F.concat(F.lit("SMR "), fixed2("smr"))
    return _rate_text("mortality_rate", "mortality rate ")


def digest_rows(alerts: DataFrame, model_id: str) -> DataFrame:
    """Outbox rows for one model's (already gated and ranked) alerts.

    A header (rank 0), one block per alert (rank 1..), then a summary
    (rank = alerts + 1); with no alert, one 'all_clear' row and no header.
    The summary is one global aggregate row; the alert rows keep their own
    partitioning.
    """
    spec = BY_ID[model_id]
    label = MODEL_LABELS[model_id]
    parts = [
        F.concat(F.lit("#"), F.col("rank").cast("string"), F.lit(" "), F.col(H)),
        _rate_text("mortality_rate", "mortality rate "),
        F.concat(F.lit("deaths "), F.col("deaths").cast("string")),
        F.concat(F.lit("threshold "), _threshold_text(model_id)),
    ]
    if spec.metric == "smr":
        parts.append(F.concat(F.lit("SMR "), fixed2("smr")))
    parts.append(F.concat(F.lit("last 6 months: "), _history_text(F.col("last_6_months_mortality"))))
    blocks = alerts.select(
        F.lit(model_id).alias("model_id"),
        F.lit("alert").alias("kind"),
        F.col("rank").cast("int").alias("rank"),
        F.col(H),
        F.concat_ws("\n", *parts).alias("text"),
    )
    totals = alerts.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
        F.avg("mortality_rate").alias("mean_rate"),
        F.first("current_period", ignorenulls=True).alias("period"),
    )
    header = totals.filter(F.col("n") > 0).select(
        F.lit(model_id).alias("model_id"),
        F.lit("header").alias("kind"),
        F.lit(0).alias("rank"),
        F.lit(None).cast("string").alias(H),
        F.concat(F.lit(f"{label}: "), F.col("n").cast("string"), F.lit(" hospital(s) flagged for "), F.col("period")).alias("text"),
    )
    summary = totals.select(
        F.lit(model_id).alias("model_id"),
        F.when(F.col("n") > 0, "summary").otherwise("all_clear").alias("kind"),
        F.when(F.col("n") > 0, F.col("n") + 1).otherwise(F.lit(1)).cast("int").alias("rank"),
        F.lit(None).cast("string").alias(H),
        F.when(
            F.col("n") > 0,
            F.concat(
                F.lit("Summary: "),
                F.col("n").cast("string"),
                F.lit(" alert(s), "),
                F.col("deaths").cast("string"),
                F.lit(" deaths in total, "),
                _rate_text("mean_rate", "mean mortality rate "),
            ),
        )
        .otherwise(F.lit(f"All clear: no hospital triggered {label.lower()}."))
        .alias("text"),
    )
    return header.unionByName(blocks).unionByName(summary)


def run_rows(alerts: DataFrame, model_id: str) -> DataFrame:
    """Alert-run outbox: one row per kept alert plus a rank-0 summary row; alert_count on every row."""
    totals = alerts.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("deaths"),
        F.avg("mortality_rate").alias("mean_rate"),
    ).first()
    n = int(totals["n"])
    rows = alerts.select(
        F.lit(model_id).alias("model_id"),
        F.col("rank").cast("int"),
        F.col(H),
        F.col("deaths").cast("long"),
        F.col("mortality_rate"),
        F.col("threshold"),
        F.lit(n).cast("long").alias("alert_count"),
        F.concat(
            F.col(H),
            F.lit(": "),
            _value_text(model_id),
            F.lit(" above "),
            _threshold_text(model_id),
            F.lit("; "),
            _rate_text("mortality_rate", "mortality rate "),
            F.lit(", deaths "),
            F.col("deaths").cast("string"),
        ).alias("message"),
    )
    if n:
        mean = NO_RATE if totals["mean_rate"] is None else f"mean mortality rate {totals['mean_rate']:.2f}%"
        text = f"{n} hospital(s) flagged, {totals['deaths']} deaths, {mean}"
    else:
        text = f"All clear: no hospital triggered {MODEL_LABELS[model_id].lower()}."
    summary = alerts.sparkSession.range(1).select(
        F.lit(model_id).alias("model_id"),
        F.lit(0).cast("int").alias("rank"),
        F.lit(None).cast("string").alias(H),
        F.lit(totals["deaths"]).cast("long").alias("deaths"),
        F.lit(totals["mean_rate"]).cast("double").alias("mortality_rate"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(n).cast("long").alias("alert_count"),
        F.lit(text).alias("message"),
    )
    return summary.unionByName(rows)


def csv_field(c: Column) -> Column:
    """CSV text of a field: quoted, inner quotes doubled, when it holds a comma, quote or newline."""
    needs = c.contains(",") | c.contains('"') | c.contains("\n")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def csv_values(alerts: DataFrame, model_id: str) -> DataFrame:
    """The alerts of one model with their rank and the plain text of each CSV field."""
    spec = BY_ID[model_id]
    if spec.statistic == "trend":
        value = F.concat(
            fixed2_ties_up(F.col("trend_info.rate1")),
            F.lit("% → "),
            fixed2_ties_up(F.col("trend_info.rate2")),
            F.lit("% → "),
            fixed2_ties_up(F.col("trend_info.rate3")),
            F.lit("%"),
        )
    elif spec.metric == "smr":
        value = fixed2_ties_up("smr")
    elif spec.metric == "rate":
        value = fixed2_ties_up("mortality_rate")
    else:
        value = F.col("deaths").cast("string")
    months = [
        fixed2_ties_up(F.element_at("last_6_months_mortality", i)["mortality_rate"]).alias(f"month{i}") for i in range(1, 7)
    ]
    return alerts.select(
        F.col("rank").cast("int"),
        F.col(H).alias("hospital"),
        F.col("current_period"),
        F.col("deaths").cast("string").alias("deaths"),
        fixed2_ties_up("mortality_rate").alias("mortality_rate"),
        value.alias("value"),
        fixed2_ties_up("threshold").alias("threshold"),
        F.col("status"),
        *months,
    )


def csv_rows(values: DataFrame) -> DataFrame:
    """The fields of :func:`csv_values` as they stand in a CSV file: quoted where needed, empty for NULL."""
    return values.select("rank", *[F.coalesce(csv_field(F.col(c)), F.lit("")).alias(c) for c in values.columns if c != "rank"])


# Reference SQL (DuckDB) with the default arguments.
GATE_AUDIT_SQL = """
SELECT c.hospital_name, c.deaths AS current_deaths, p.deaths AS previous_deaths,
       CAST(c.deaths - p.deaths AS BIGINT) AS increase, c.deaths - p.deaths <= 2 AS excluded
FROM monthly_cache c JOIN monthly_cache p ON c.hospital_name = p.hospital_name
WHERE c.year = 2025 AND c.month = 11 AND p.year = 2025 AND p.month = 10
"""

"""The thirteen alert models, evaluated together in one plan.

Models 1-12 compare the current month of a hospital with a baseline made of
its latest stored months: the metric is deaths, standardized mortality ratio
(SMR) or mortality rate; the baseline statistic is the highest value or the
mean plus one sample SD; the lookback is 3 or 6 months. Model 13 flags a rate
that rose in each of the last two calendar months.

Plan shape: the stored monthly table (one row per hospital and month, far
smaller than the stay table) is hash-partitioned once by hospital. Two window
passes rank each hospital's baseline months, and one grouped aggregate on the
same partitioning computes every statistic for every model at once. The
per-model thresholds are then unpacked with ``inline`` into one row per
hospital and model, so all models share a single scan and a single shuffle.
The stay table is read only for the expected death fraction (SMR models) and,
when the current month is stored for no hospital, for the live month.

Rules, for the month P of ``as_of``:

* Candidates are the hospitals of the stored monthly table.
* Current value: the stored P row; if no hospital has a stored P row, the
  live P cohort from the stays (admitted in P); otherwise zeros.
* Baseline: stored months up to P, minus P when the hospital has a stored P
  row, else minus P-1; the N latest of what remains (months with rows, so a
  gap reaches further back). An empty baseline never fires.
* A model fires when value - threshold exceeds 1e-9.
* The optional death-increase gate keeps an alert only when P-1 has no stored
  row or the deaths rose by more than ``min_increase``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import TOLERANCE, is_death, month_index, period_label, rate_2dp
from wardstat.functions.ordering import rank_within
from wardstat.operators.mortality import ADMIT, DEFAULT_AS_OF, DISPOSITION, expected_rate

H = "hospital_name"


@dataclass(frozen=True)
class ModelSpec:
    """One alert model: which metric, which baseline statistic, how many months back."""

    model_id: str
    metric: str  # "deaths", "smr" or "rate"
    statistic: str  # "max", "mean_sd" or "trend"
    lookback: int

    @property
    def unit(self) -> str:
        return {"deaths": " deaths", "smr": "", "rate": "%"}[self.metric]


MODELS: tuple[ModelSpec, ...] = (
    ModelSpec("model1", "deaths", "max", 3),
    ModelSpec("model2", "deaths", "max", 6),
    ModelSpec("model3", "deaths", "mean_sd", 3),
    ModelSpec("model4", "deaths", "mean_sd", 6),
    ModelSpec("model5", "smr", "max", 3),
    ModelSpec("model6", "smr", "max", 6),
    ModelSpec("model7", "smr", "mean_sd", 3),
    ModelSpec("model8", "smr", "mean_sd", 6),
    ModelSpec("model9", "rate", "max", 3),
    ModelSpec("model10", "rate", "max", 6),
    ModelSpec("model11", "rate", "mean_sd", 3),
    ModelSpec("model12", "rate", "mean_sd", 6),
    ModelSpec("model13", "rate", "trend", 3),
)
BY_ID = {m.model_id: m for m in MODELS}

# What each model tests, for messages and exports.
MODEL_LABELS = {
    "model1": "Deaths above the highest of the last 3 months",
    "model2": "Deaths above the highest of the last 6 months",
    "model3": "Deaths above mean + 1 SD of the last 3 months",
    "model4": "Deaths above mean + 1 SD of the last 6 months",
    "model5": "SMR above the highest of the last 3 months",
    "model6": "SMR above the highest of the last 6 months",
    "model7": "SMR above mean + 1 SD of the last 3 months",
    "model8": "SMR above mean + 1 SD of the last 6 months",
    "model9": "Mortality rate above the highest of the last 3 months",
    "model10": "Mortality rate above the highest of the last 6 months",
    "model11": "Mortality rate above mean + 1 SD of the last 3 months",
    "model12": "Mortality rate above mean + 1 SD of the last 6 months",
    "model13": "Mortality rate rising for two consecutive months",
}

HISTORY_TYPE = "array<struct<period:string,mortality_rate:double>>"
TREND_TYPE = "struct<month1:string,month2:string,month3:string,rate1:double,rate2:double,rate3:double>"

ALERT_COLUMNS = [
    "model_id",
    "rank",
    H,
    "current_period",
    "deaths",
    "mortality_rate",
    "smr",
    "threshold",
    "status",
    "last_6_months_mortality",
    "trend_info",
]


def resolve_models(models) -> tuple[ModelSpec, ...]:
    if models is None:
        return MODELS
    if isinstance(models, (str, ModelSpec)):
        models = [models]
    out = []
    for m in models:
        spec = m if isinstance(m, ModelSpec) else BY_ID.get(m)
        if spec is None:
            raise ValueError(f"unknown alert model {m!r}; known: {', '.join(BY_ID)}")
        out.append(spec)
    return tuple(out)


# ---------------------------------------------------------------------------
# Per-hospital inputs


def stored_rows(monthly: DataFrame) -> DataFrame:
    """Stored monthly rows with a month index ``midx``."""
    return monthly.select(
        H,
        month_index("year", "month").alias("midx"),
        "total_patients",
        "deaths",
        "mortality_rate",
    )


def live_cohort(stays: DataFrame, first_idx: int, last_idx: int) -> DataFrame:
    """Live monthly aggregates by admission month, for months ``first_idx..last_idx``.

    Columns: e (month index), hospital_name, live_total, live_deaths.
    """
    rows = stays.filter(
        cal.ts_in_days(ADMIT, cal.idx_first_day(first_idx), cal.idx_last_day(last_idx))
        & F.col(H).isNotNull()
    )
    return rows.groupBy(
        month_index(F.year(ADMIT), F.month(ADMIT)).alias("e"),
        F.col(H),
    ).agg(
        F.count(F.lit(1)).alias("live_total"),
        F.count_if(is_death(DISPOSITION)).alias("live_deaths"),
    )


def _lookbacks(specs) -> list[int]:
    return sorted({s.lookback for s in specs if s.statistic != "trend"})


def hospital_frame(
    rows: DataFrame,
    specs: tuple[ModelSpec, ...],
    expected: DataFrame | None,
    live: DataFrame | None,
    any_stored: DataFrame | bool,
) -> DataFrame:
    """One row per (evaluation month ``e``, hospital) with every input the models need.

    ``rows`` holds stored rows (hospital_name, midx, measures) tagged with the
    evaluation month ``e``; rows after ``e`` only make the hospital a candidate.
    ``any_stored`` says, per evaluation month, whether any hospital has a
    stored row for it (a DataFrame of e, any_stored, or one plan-time flag).
    """
    need_smr = any(s.metric == "smr" for s in specs)
    if need_smr:
        rows = rows.join(expected, H, "left").withColumn(
            "smr",
            F.when(F.col("expected") > 0, F.col("mortality_rate") / F.lit(100.0) / F.col("expected")),
        )

    per_hospital = Window.partitionBy("e", H)
    rows = rows.withColumn(
        "has_cur", F.max((F.col("midx") == F.col("e")).cast("int")).over(per_hospital) == 1
    )
    excluded = F.when(F.col("has_cur"), F.col("e")).otherwise(F.col("e") - 1)
    rows = rows.withColumn("in_base", (F.col("midx") <= F.col("e")) & (F.col("midx") != excluded))
    rows = rows.withColumn(
        "recency",
        F.when(
            F.col("in_base"),
            F.row_number().over(per_hospital.orderBy(F.col("in_base").desc(), F.col("midx").desc())),
        ),
    )

    # The aggregates are written as SQL expressions: one parse each instead of many small calls.
    aggs = [
        "max(CAST(has_cur AS INT)) AS has_cur",
        "max(CASE WHEN midx = e THEN total_patients END) AS s_total",
        "max(CASE WHEN midx = e THEN deaths END) AS s_deaths",
        "max(CASE WHEN midx = e THEN mortality_rate END) AS s_rate",
        "max(CAST(midx = e - 1 AS INT)) = 1 AS has_prev",
        "max(CASE WHEN midx = e - 1 THEN deaths END) AS prev_deaths",
    ]
    for k in range(6):
        aggs += [
            f"max(CAST(midx = e - {k} AS INT)) = 1 AS h{k}_present",
            f"max(CASE WHEN midx = e - {k} THEN mortality_rate END) AS h{k}_rate",
        ]
    metrics = {"deaths": "CAST(deaths AS DOUBLE)", "rate": "mortality_rate", "smr": "smr"}
    used_metrics = sorted({s.metric for s in specs if s.statistic != "trend"})
    for n in _lookbacks(specs):
        aggs.append(f"CAST(count(CASE WHEN recency <= {n} THEN 1 END) AS INT) AS n{n}")
        for m in used_metrics:
            x = f"CASE WHEN recency <= {n} THEN {metrics[m]} END"
            aggs += [f"max({x}) AS {m}_max{n}", f"avg({x}) AS {m}_avg{n}", f"stddev_samp({x}) AS {m}_sd{n}"]
    if need_smr:
        aggs.append("first(expected, true) AS expected")
    frame = rows.groupBy("e", H).agg(*[F.expr(a) for a in aggs])

    if isinstance(any_stored, bool):
        frame = frame.withColumn("any_stored", F.lit(any_stored))
    else:
        frame = frame.join(F.broadcast(any_stored), "e", "left")
    if live is not None:
        frame = frame.join(live, ["e", H], "left")
    else:
        frame = frame.withColumn("live_total", F.lit(None).cast("long")).withColumn(
            "live_deaths", F.lit(None).cast("long")
        )

    stored = F.col("has_cur") == 1
    use_live = ~F.coalesce(F.col("any_stored"), F.lit(False)) & F.col("live_total").isNotNull()
    source = F.when(stored, "stored").when(use_live, "live").otherwise("none")
    cur_total = F.when(stored, F.col("s_total")).when(use_live, F.col("live_total")).otherwise(F.lit(0)).cast("long")
    cur_deaths = F.when(stored, F.col("s_deaths")).when(use_live, F.col("live_deaths")).otherwise(F.lit(0)).cast("long")
    cur_rate = (
        F.when(stored, F.col("s_rate")).when(use_live, rate_2dp("live_deaths", "live_total")).otherwise(F.lit(0.0))
    )
    frame = frame.select("*", source.alias("source"), cur_total.alias("cur_total"), cur_deaths.alias("cur_deaths"), cur_rate.alias("cur_rate"))
    extra = [
        _history(replace_current=False).cast(HISTORY_TYPE).alias("hist_stored"),
        _history(replace_current=True).cast(HISTORY_TYPE).alias("hist_current"),
    ]
    if need_smr:
        extra.append(F.when(F.col("expected") > 0, F.col("cur_rate") / F.lit(100.0) / F.col("expected")).alias("cur_smr"))
    return frame.select("*", *extra)


def _label_sql(offset: int) -> str:
    return f"format_string('%04d-%02d', CAST(floor((e - {offset}) / 12) AS INT), CAST(pmod(e - {offset}, 12) + 1 AS INT))"


def _stored_or_zero_sql(k: int) -> str:
    return f"CASE WHEN h{k}_present THEN h{k}_rate ELSE 0.0 END"


def _stored_or_zero(k: int) -> Column:
    return F.expr(_stored_or_zero_sql(k))


def _history(replace_current: bool) -> Column:
    """Six {period, mortality_rate} entries for P-5 .. P; the last is the resolved current rate if asked."""
    entries = []
    for k in range(5, -1, -1):
        rate = "cur_rate" if (k == 0 and replace_current) else _stored_or_zero_sql(k)
        entries.append(f"named_struct('period', {_label_sql(k)}, 'mortality_rate', CAST({rate} AS DOUBLE))")
    return F.expr(f"array({', '.join(entries)})")


def _model_struct(spec: ModelSpec) -> Column:
    """One struct per model with its value, threshold, verdict and output fields, as one SQL expression."""
    if spec.statistic == "trend":
        r3, r2, r1 = "cur_rate", _stored_or_zero_sql(1), _stored_or_zero_sql(2)
        value, threshold = r3, r1
        fires = f"coalesce(({r3}) > ({r2}) AND ({r2}) > ({r1}), false)"
        n_base = "CAST(NULL AS INT)"
        smr = "CAST(NULL AS DOUBLE)"
        trend = (
            f"named_struct('month1', {_label_sql(2)}, 'month2', {_label_sql(1)}, 'month3', {_label_sql(0)}, "
            f"'rate1', {r1}, 'rate2', {r2}, 'rate3', {r3})"
        )
        history = "hist_stored"
        order_value = "cur_rate"
    else:
        m, n = spec.metric, spec.lookback
        value = {"deaths": "CAST(cur_deaths AS DOUBLE)", "rate": "cur_rate", "smr": "cur_smr"}[m]
        if spec.statistic == "max":
            threshold = f"{m}_max{n}"
        else:
            threshold = f"{m}_avg{n} + coalesce({m}_sd{n}, 0.0)"
        fires = f"coalesce(({value}) - ({threshold}) > {TOLERANCE!r}, false)"
        n_base = f"n{n}"
        smr = value if m == "smr" else "CAST(NULL AS DOUBLE)"
        trend = f"CAST(NULL AS {TREND_TYPE})"
        history = "hist_current"
        order_value = value
    return F.expr(
        f"named_struct('model_id', '{spec.model_id}', 'value', CAST({value} AS DOUBLE), "
        f"'threshold', CAST({threshold} AS DOUBLE), 'baseline_months', {n_base}, 'fires', {fires}, "
        f"'order_value', CAST({order_value} AS DOUBLE), 'smr', {smr}, 'history', {history}, "
        f"'trend', CAST({trend} AS {TREND_TYPE}))"
    )


def model_rows(frame: DataFrame, specs: tuple[ModelSpec, ...]) -> DataFrame:
    """Unpack the per-hospital frame into one row per (evaluation month, hospital, model)."""
    per_model = F.array(*[_model_struct(s) for s in specs])
    return frame.select(
        "e",
        H,
        "cur_total",
        "cur_deaths",
        "cur_rate",
        "has_prev",
        "prev_deaths",
        "source",
        F.inline(per_model),
    )


def gate(rows: DataFrame, min_increase: int = 2) -> Column:
    """The death-increase gate: P-1 unstored, or deaths rose by more than ``min_increase``."""
    return ~F.col("has_prev") | ((F.col("cur_deaths") - F.col("prev_deaths")) > F.lit(min_increase))


def rank_alerts(alerts: DataFrame, n_months: int = 1) -> DataFrame:
    """Rank alerts 1.. within each model (and evaluation month): metric descending, then name.

    The ranks come from positions in one global order, so no model's alerts
    need to meet in a single task (the number of hospitals grows with the
    data). There are at most 13 x ``n_months`` groups.
    """
    keyed = alerts.withColumn("_desc", -F.col("order_value"))
    return rank_within(keyed, ["e", "model_id"], ["_desc", H], max_groups=len(MODELS) * n_months).drop("_desc")


def alert_shape(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "model_id",
        "rank",
        H,
        period_label("e").alias("current_period"),
        F.col("cur_deaths").alias("deaths"),
        F.col("cur_rate").alias("mortality_rate"),
        "smr",
        "threshold",
        F.lit("Alert").alias("status"),
        F.col("history").alias("last_6_months_mortality"),
        F.col("trend").alias("trend_info"),
    )


def month_frame(monthly: DataFrame, stays: DataFrame, as_of, specs) -> DataFrame:
    """The per-hospital model inputs for the month of ``as_of`` (see :func:`hospital_frame`)."""
    day = cal.as_date(as_of, DEFAULT_AS_OF)
    p = cal.idx_of(day)
    rows = stored_rows(monthly).withColumn("e", F.lit(p))
    # Plan-time decision: the live month is read only if no hospital has a stored row for P.
    any_stored = monthly.filter((F.col("year") == day.year) & (F.col("month") == day.month)).limit(1).count() > 0
    live = None if any_stored else live_cohort(stays, p, p)
    need_smr = any(s.metric == "smr" for s in specs)
    expected = expected_rate(stays).withColumnRenamed("expected_death_percentage", "expected") if need_smr else None
    return hospital_frame(rows, specs, expected, live, any_stored)


def evaluate_models(
    monthly: DataFrame,
    stays: DataFrame,
    as_of: dt.date | str | None = None,
    models=None,
    gated: bool = False,
    min_increase: int = 2,
) -> DataFrame:
    """Alerts of the given models (default all thirteen) for the month of ``as_of``."""
    specs = resolve_models(models)
    frame = month_frame(monthly, stays, as_of, specs)
    rows = model_rows(frame, specs).filter(F.col("fires"))
    if gated:
        rows = rows.filter(gate(rows, min_increase))
    return alert_shape(rank_alerts(rows))


def model_alerts(monthly: DataFrame, stays: DataFrame, model: str, as_of=None, gated: bool = False) -> DataFrame:
    """Alerts of one model; ``trend_info`` is kept only for the trend model."""
    out = evaluate_models(monthly, stays, as_of, [model], gated)
    if BY_ID[model].statistic != "trend":
        out = out.drop("trend_info")
    return out


def model_audit(monthly: DataFrame, stays: DataFrame, as_of=None) -> DataFrame:
    """Every candidate hospital under models 1-12: value, threshold, baseline size and verdict."""
    specs = tuple(s for s in MODELS if s.statistic != "trend")
    frame = month_frame(monthly, stays, as_of, specs)
    rows = model_rows(frame, specs)
    return rows.select(H, "model_id", "value", "threshold", "baseline_months", "fires")


def backtest(
    monthly: DataFrame,
    stays: DataFrame,
    start: str = "2025-01",
    end: str = "2025-10",
    model: str = "model10",
) -> DataFrame:
    """Replay one model at the end of every month of ``start..end``.

    Each stored row is copied to every evaluation month at or after its own
    month (``explode`` of a bounded month sequence), so each month sees only
    the rows stored up to it; all months are then evaluated in the same single
    plan as one month. The live month is used, per evaluation month, only when
    no hospital has a stored row for it; without such a month no stays are read for it.
    """
    specs = resolve_models([model])
    first, last = cal.parse_month(start), cal.parse_month(end)
    base = stored_rows(monthly).filter(F.col("midx") <= last)
    rows = base.withColumn(
        "e", F.explode(F.sequence(F.greatest(F.col("midx"), F.lit(first)), F.lit(last)))
    )
    any_stored = (
        base.filter(F.col("midx").between(first, last))
        .groupBy(F.col("midx").alias("e"))
        .agg(F.lit(True).alias("any_stored"))
    )
    # At most one row per month replayed. The stays are read only from the first unstored month to the last.
    unstored = sorted(set(range(first, last + 1)) - {r["e"] for r in any_stored.select("e").collect()})
    live = live_cohort(stays, unstored[0], unstored[-1]) if unstored else None
    any_stored = any_stored if unstored else True
    expected = None
    if specs[0].metric == "smr":
        expected = expected_rate(stays).withColumnRenamed("expected_death_percentage", "expected")
    frame = hospital_frame(rows, specs, expected, live, any_stored)
    ranked = rank_alerts(model_rows(frame, specs).filter(F.col("fires")), last - first + 1)
    return ranked.select(
        period_label("e").alias("period"),
        H,
        "rank",
        F.col("cur_deaths").alias("deaths"),
        F.col("cur_rate").alias("mortality_rate"),
        "threshold",
    )


# ---------------------------------------------------------------------------
# Building blocks exposed on their own


def recent_baseline(monthly: DataFrame, as_of=None, n: int = 6) -> DataFrame:
    """The N latest stored months per hospital that serve as the baseline, with recency 1..N."""
    day = cal.as_date(as_of, DEFAULT_AS_OF)
    p = cal.idx_of(day)
    rows = monthly.withColumn("midx", month_index("year", "month")).filter(F.col("midx") <= p)
    w = Window.partitionBy(H)
    rows = rows.withColumn("has_cur", F.max((F.col("midx") == p).cast("int")).over(w) == 1)
    excluded = F.when(F.col("has_cur"), F.lit(p)).otherwise(F.lit(p - 1))
    rows = rows.filter(F.col("midx") != excluded)
    rows = rows.withColumn("recency", F.row_number().over(w.orderBy(F.col("midx").desc())).cast("int"))
    return rows.filter(F.col("recency") <= n).select(
        H, "year", "month", "total_patients", "deaths", "mortality_rate", "recency"
    )


def _calendar_lookup(monthly: DataFrame, as_of, ks) -> DataFrame:
    day = cal.as_date(as_of, DEFAULT_AS_OF)
    p = cal.idx_of(day)
    rows = stored_rows(monthly).filter(F.col("midx").between(p - max(ks), p))
    aggs = []
    for k in ks:
        aggs += [
            (F.max((F.col("midx") == p - k).cast("int")) == 1).alias(f"h{k}_present"),
            F.max(F.when(F.col("midx") == p - k, F.col("mortality_rate"))).alias(f"h{k}_rate"),
            F.max(F.when(F.col("midx") == p - k, F.col("deaths"))).alias(f"h{k}_deaths"),
        ]
    found = rows.groupBy(H).agg(*aggs)
    # Hospitals without rows in the window still get a row, with every month absent.
    return monthly.select(H).distinct().join(found, H, "left").withColumn("e", F.lit(p))


def three_month_rates(monthly: DataFrame, as_of=None) -> DataFrame:
    """Stored rates of P-2, P-1 and P per hospital; 0.0 when the month has no row."""
    t = _calendar_lookup(monthly, as_of, [0, 1, 2])

    def r(k):
        return F.when(F.coalesce(F.col(f"h{k}_present"), F.lit(False)), F.col(f"h{k}_rate")).otherwise(F.lit(0.0))

    return t.select(H, r(2).alias("rate_p2"), r(1).alias("rate_p1"), r(0).alias("rate_p"))


def six_month_history(monthly: DataFrame, as_of=None) -> DataFrame:
    """Stored rates of the six calendar months ending at P, oldest first; 0.0 when absent."""
    t = _calendar_lookup(monthly, as_of, list(range(6)))
    for k in range(6):
        t = t.withColumn(f"h{k}_present", F.coalesce(F.col(f"h{k}_present"), F.lit(False)))
    return t.select(H, _history(replace_current=False).cast(HISTORY_TYPE).alias("history"))


def previous_month_deaths(monthly: DataFrame, as_of=None) -> DataFrame:
    """Stored deaths of calendar month P-1 per hospital; NULL when that month has no row."""
    t = _calendar_lookup(monthly, as_of, [1])
    return t.select(H, F.col("h1_deaths").cast("long").alias("previous_deaths"))


def current_month_resolve(monthly: DataFrame, stays: DataFrame, as_of=None) -> DataFrame:
    """Current month per candidate: stored row, else live when P is wholly unstored, else zeros."""
    frame = month_frame(monthly, stays, as_of, ())
    return frame.select(
        H,
        F.col("cur_total").alias("total_patients"),
        F.col("cur_deaths").alias("deaths"),
        F.col("cur_rate").alias("mortality_rate"),
        "source",
    )

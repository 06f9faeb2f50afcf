"""Reference SQL (DuckDB) for the alert models at 2025-11-19, used to check the Spark plans.

Each model is written out the plain way, one query per model, over views
named like the tables: ``monthly_cache`` and ``icu_stays``.
"""

from __future__ import annotations

from wardstat.operators.alerts import MODELS, ModelSpec

_P = 2025 * 12 + 11 - 1  # month index of 2025-11
_DEATH = "coalesce(contains(lower(icu_discharge_disposition), 'death'), false)"
_TREND_TYPE = "STRUCT(month1 VARCHAR, month2 VARCHAR, month3 VARCHAR, rate1 DOUBLE, rate2 DOUBLE, rate3 DOUBLE)"
_LABEL = "strftime(make_date(CAST(k // 12 AS BIGINT), CAST(k % 12 + 1 AS BIGINT), 1), '%Y-%m')"

# Whether any hospital has a stored row for the current month.
_ANY_STORED = f"(SELECT count(*) > 0 FROM monthly_cache WHERE year * 12 + month - 1 = {_P})"
# One history entry of month index k: the stored rate, 0.0 when the month has no row.
_HIST_ENTRY = (
    f"{{'period': {_LABEL}, "
    "'mortality_rate': CASE WHEN len(map_extract(mp, k)) = 0 THEN 0.0 ELSE map_extract(mp, k)[1] END}"
)

_COMMON = f"""
m AS (
  SELECT hospital_name AS h, year * 12 + month - 1 AS midx, total_patients, deaths, mortality_rate AS rate
  FROM monthly_cache),
cand AS (SELECT DISTINCT h FROM m),
flags AS (SELECT h, bool_or(midx = {_P}) AS has_cur FROM m GROUP BY h),

ex AS (
  SELECT hospital_name AS h, min(expected_death_percentage) AS e FROM icu_stays
  WHERE hospital_name IS NOT NULL AND expected_death_percentage IS NOT NULL GROUP BY 1),
live AS (
  SELECT hospital_name AS h, count(*) AS n, count(*) FILTER (WHERE {_DEATH}) AS d
  FROM icu_stays
  WHERE hospital_name IS NOT NULL
    AND timezone('UTC', icu_admit_date) >= TIMESTAMP '2025-11-01'
    AND timezone('UTC', icu_admit_date) < TIMESTAMP '2025-12-01'
  GROUP BY 1),
cur AS (
  SELECT c.h,
    CASE WHEN s.h IS NOT NULL THEN 'stored' WHEN NOT {_ANY_STORED} AND l.h IS NOT NULL THEN 'live' ELSE 'none' END AS source,
    CASE WHEN s.h IS NOT NULL THEN s.total_patients WHEN NOT {_ANY_STORED} AND l.h IS NOT NULL THEN l.n ELSE 0 END AS total,
    CASE WHEN s.h IS NOT NULL THEN s.deaths WHEN NOT {_ANY_STORED} AND l.h IS NOT NULL THEN l.d ELSE 0 END AS deaths,
    CASE WHEN s.h IS NOT NULL THEN s.rate
         WHEN NOT {_ANY_STORED} AND l.h IS NOT NULL THEN round_even(CAST(l.d AS DOUBLE) / l.n * 100 * 100, 0) / 100
         ELSE 0.0 END AS rate
  FROM cand c
  LEFT JOIN m s ON s.h = c.h AND s.midx = {_P}
  LEFT JOIN live l ON l.h = c.h),
prev AS (SELECT h, deaths AS prev_deaths FROM m WHERE midx = {_P - 1}),
base AS (
  SELECT m.h, CAST(m.deaths AS DOUBLE) AS deaths, m.rate,
         CASE WHEN ex.e > 0 THEN m.rate / 100.0 / ex.e END AS smr,
         row_number() OVER (PARTITION BY m.h ORDER BY m.midx DESC) AS recency
  FROM m JOIN flags f USING (h) LEFT JOIN ex USING (h)
  WHERE m.midx <= {_P} AND m.midx <> CASE WHEN f.has_cur THEN {_P} ELSE {_P - 1} END),
rate_maps AS (SELECT h, map(list(midx), list(rate)) AS mp FROM m GROUP BY h),
stored_hist AS (
  SELECT h,
         list_transform(range({_P - 5}, {_P + 1}), lambda k: {_HIST_ENTRY}) AS hist5,
         list_transform(range({_P - 5}, {_P}), lambda k: {_HIST_ENTRY}) AS hist_prior
  FROM rate_maps),
rates3 AS (
  SELECT c.h,
    CASE WHEN s1.h IS NULL THEN 0.0 ELSE s1.rate END AS r2,
    CASE WHEN s2.h IS NULL THEN 0.0 ELSE s2.rate END AS r1
  FROM cand c
  LEFT JOIN m s1 ON s1.h = c.h AND s1.midx = {_P - 1}
  LEFT JOIN m s2 ON s2.h = c.h AND s2.midx = {_P - 2})
"""

_GATE = "(prev.prev_deaths IS NULL OR cur.deaths - prev.prev_deaths > 2)"


def _model_select(spec: ModelSpec, gated: bool, with_trend: bool) -> str:
    gate = f" AND {_GATE}" if gated else ""
    if spec.statistic == "trend":
        trend = (
            f"{{'month1': '2025-09', 'month2': '2025-10', 'month3': '2025-11', "
            f"'rate1': rates3.r1, 'rate2': rates3.r2, 'rate3': cur.rate}}"
        )
        return f"""
SELECT '{spec.model_id}' AS model_id,
       CAST(row_number() OVER (ORDER BY cur.rate DESC, cur.h) AS INTEGER) AS rank,
       cur.h AS hospital_name, '2025-11' AS current_period, CAST(cur.deaths AS BIGINT) AS deaths,
       cur.rate AS mortality_rate, CAST(NULL AS DOUBLE) AS smr, rates3.r1 AS threshold, 'Alert' AS status,
       stored_hist.hist5 AS last_6_months_mortality,
       CAST({trend} AS {_TREND_TYPE}) AS trend_info
FROM cur JOIN rates3 USING (h) JOIN stored_hist USING (h) LEFT JOIN prev USING (h)
WHERE cur.rate > rates3.r2 AND rates3.r2 > rates3.r1{gate}"""
    col = {"deaths": "deaths", "rate": "rate", "smr": "smr"}[spec.metric]
    value = {
        "deaths": "CAST(cur.deaths AS DOUBLE)",
        "rate": "cur.rate",
        "smr": "CASE WHEN ex.e > 0 THEN cur.rate / 100.0 / ex.e END",
    }[spec.metric]
    if spec.statistic == "max":
        stat = f"max({col})"
    else:
        stat = f"avg({col}) + coalesce(stddev_samp({col}), 0)"
    smr = value if spec.metric == "smr" else "CAST(NULL AS DOUBLE)"
    trend = f", CAST(NULL AS {_TREND_TYPE}) AS trend_info" if with_trend else ""
    return f"""
SELECT '{spec.model_id}' AS model_id,
       CAST(row_number() OVER (ORDER BY {value} DESC, cur.h) AS INTEGER) AS rank,
       cur.h AS hospital_name, '2025-11' AS current_period, CAST(cur.deaths AS BIGINT) AS deaths,
       cur.rate AS mortality_rate, {smr} AS smr, thr.threshold, 'Alert' AS status,
       list_append(stored_hist.hist_prior, {{'period': '2025-11', 'mortality_rate': cur.rate}}) AS last_6_months_mortality{trend}
FROM cur
JOIN (SELECT h, {stat} AS threshold FROM base WHERE recency <= {spec.lookback} GROUP BY h) thr USING (h)
JOIN stored_hist USING (h) LEFT JOIN ex USING (h) LEFT JOIN prev USING (h)
WHERE {value} - thr.threshold > 1e-9{gate}"""


def _one_model(spec: ModelSpec) -> str:
    return f"WITH {_COMMON}{_model_select(spec, False, spec.statistic == 'trend')}"


def _all_models(gated: bool) -> str:
    parts = [f"SELECT * FROM ({_model_select(s, gated, True)})" for s in MODELS]
    return f"WITH {_COMMON}" + "\nUNION ALL\n".join(parts)


MODEL_SQL = {s.model_id: _one_model(s) for s in MODELS}
MODEL_RESULTS_SQL = _all_models(False)
ALL_MODELS_GATED_SQL = _all_models(True)

CURRENT_MONTH_RESOLVE_SQL = f"""
WITH {_COMMON}
SELECT h AS hospital_name, CAST(total AS BIGINT) AS total_patients, CAST(deaths AS BIGINT) AS deaths,
       rate AS mortality_rate, source
FROM cur
"""

PREVIOUS_MONTH_DEATHS_SQL = f"""
WITH {_COMMON}
SELECT c.h AS hospital_name, CAST(prev.prev_deaths AS BIGINT) AS previous_deaths
FROM cand c LEFT JOIN prev USING (h)
"""

THREE_MONTH_RATES_SQL = f"""
WITH {_COMMON}
SELECT c.h AS hospital_name, rates3.r1 AS rate_p2, rates3.r2 AS rate_p1,
       CASE WHEN s.h IS NULL THEN 0.0 ELSE s.rate END AS rate_p
FROM cand c JOIN rates3 USING (h) LEFT JOIN m s ON s.h = c.h AND s.midx = {_P}
"""

SIX_MONTH_HISTORY_SQL = f"""
WITH {_COMMON}
SELECT h AS hospital_name, hist5 AS history FROM stored_hist
"""

RECENT_BASELINE_SQL = f"""
WITH {_COMMON}
SELECT b.hospital_name, b.year, b.month, b.total_patients, b.deaths, b.mortality_rate, CAST(b.recency AS INTEGER) AS recency
FROM (
  SELECT mc.*, row_number() OVER (PARTITION BY mc.hospital_name ORDER BY mc.year DESC, mc.month DESC) AS recency
  FROM monthly_cache mc JOIN flags f ON f.h = mc.hospital_name
  WHERE mc.year * 12 + mc.month - 1 <= {_P}
    AND mc.year * 12 + mc.month - 1 <> CASE WHEN f.has_cur THEN {_P} ELSE {_P - 1} END) b
WHERE b.recency <= 6
"""


def _audit_select(spec: ModelSpec) -> str:
    col = {"deaths": "deaths", "rate": "rate", "smr": "smr"}[spec.metric]
    value = {
        "deaths": "CAST(cur.deaths AS DOUBLE)",
        "rate": "cur.rate",
        "smr": "CASE WHEN ex.e > 0 THEN cur.rate / 100.0 / ex.e END",
    }[spec.metric]
    stat = f"max({col})" if spec.statistic == "max" else f"avg({col}) + coalesce(stddev_samp({col}), 0)"
    return f"""
SELECT cur.h AS hospital_name, '{spec.model_id}' AS model_id, {value} AS value, t.threshold,
       CAST(coalesce(t.n, 0) AS INTEGER) AS baseline_months, coalesce({value} - t.threshold > 1e-9, false) AS fires
FROM cur
LEFT JOIN (SELECT h, {stat} AS threshold, count(*) AS n FROM base WHERE recency <= {spec.lookback} GROUP BY h) t USING (h)
LEFT JOIN ex USING (h)"""


MODEL_AUDIT_SQL = f"WITH {_COMMON}" + "\nUNION ALL\n".join(
    _audit_select(s) for s in MODELS if s.statistic != "trend"
)

ALERT_SUMMARY_SQL = f"""
WITH ids AS (SELECT unnest([{", ".join(f"'{s.model_id}'" for s in MODELS)}]) AS model_id)
SELECT ids.model_id, CAST(count(r.hospital_name) AS BIGINT) AS alert_count,
       CAST(coalesce(sum(r.deaths), 0) AS BIGINT) AS total_deaths, avg(r.mortality_rate) AS mean_rate
FROM ids LEFT JOIN ({MODEL_RESULTS_SQL}) r USING (model_id)
GROUP BY ids.model_id
"""

# Model 10 replayed at the end of every month of 2025-01 .. 2025-10, each month
# seeing only the rows stored up to it.
ALERT_BACKTEST_SQL = f"""
WITH m AS (
  SELECT hospital_name AS h, year * 12 + month - 1 AS midx, deaths, mortality_rate AS rate FROM monthly_cache),
ev AS (SELECT range AS e FROM range({2025 * 12}, {2025 * 12 + 10})),
vis AS (SELECT ev.e, m.* FROM ev JOIN m ON m.midx <= ev.e),
cand AS (SELECT DISTINCT e, h FROM vis),
flags AS (SELECT e, h, bool_or(midx = e) AS has_cur FROM vis GROUP BY e, h),
anycur AS (SELECT ev.e, EXISTS (SELECT 1 FROM m WHERE m.midx = ev.e) AS any_stored FROM ev),
live AS (
  SELECT year(ts) * 12 + month(ts) - 1 AS e, hospital_name AS h, count(*) AS n, count(*) FILTER (WHERE {_DEATH}) AS d
  FROM (SELECT *, timezone('UTC', icu_admit_date) AS ts FROM icu_stays)
  WHERE hospital_name IS NOT NULL AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2025-11-01'
  GROUP BY 1, 2),
cur AS (
  SELECT c.e, c.h,
    CASE WHEN s.h IS NOT NULL THEN s.deaths WHEN NOT a.any_stored AND l.h IS NOT NULL THEN l.d ELSE 0 END AS deaths,
    CASE WHEN s.h IS NOT NULL THEN s.rate
         WHEN NOT a.any_stored AND l.h IS NOT NULL THEN round_even(CAST(l.d AS DOUBLE) / l.n * 100 * 100, 0) / 100
         ELSE 0.0 END AS rate
  FROM cand c JOIN anycur a USING (e)
  LEFT JOIN m s ON s.h = c.h AND s.midx = c.e
  LEFT JOIN live l ON l.h = c.h AND l.e = c.e),
base AS (
  SELECT v.e, v.h, v.rate, row_number() OVER (PARTITION BY v.e, v.h ORDER BY v.midx DESC) AS recency
  FROM vis v JOIN flags f USING (e, h)
  WHERE v.midx <> CASE WHEN f.has_cur THEN v.e ELSE v.e - 1 END),
thr AS (SELECT e, h, max(rate) AS threshold FROM base WHERE recency <= 6 GROUP BY e, h)
SELECT strftime(make_date(CAST(cur.e // 12 AS BIGINT), CAST(cur.e % 12 + 1 AS BIGINT), 1), '%Y-%m') AS period,
       cur.h AS hospital_name,
       CAST(row_number() OVER (PARTITION BY cur.e ORDER BY cur.rate DESC, cur.h) AS INTEGER) AS rank,
       CAST(cur.deaths AS BIGINT) AS deaths, cur.rate AS mortality_rate, thr.threshold
FROM cur JOIN thr USING (e, h)
WHERE cur.rate - thr.threshold > 1e-9
"""

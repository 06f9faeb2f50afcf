"""Forecasts, shifts and steadied rates against plain versions, on made-up hospitals and on the given stays."""

import datetime as dt
import math
import os
import random
from itertools import combinations

import pytest
from compare import duck
from fixtures import monthly_df

from wardstat.functions import calendar as cal
from wardstat.operators import levels
from wardstat.plans import reports as R


def made_up(seed: int, hospitals: int, months: int = 24):
    rng = random.Random(seed)
    spec = {}
    for h in range(hospitals):
        level, size = rng.betavariate(3, 30), rng.choice([3, 30, 300])
        spec[f"h{h}"] = {}
        for m in range(months):
            if rng.random() < 0.9:
                n = rng.randrange(size) + 1
                p = min(1.0, level * (3 if h % 4 == 0 and m > months // 2 else 1))
                spec[f"h{h}"][2023 + (10 + m) // 12, (10 + m) % 12 + 1] = (n, sum(rng.random() < p for _ in range(n)))
    return spec


def months_before(months: dict, year: int, month: int, n: int):
    return [months[k] for k in sorted(months) if k < (year, month)][-n:]


def test_controlled_alerts_are_exact(spark):
    spec = made_up(4, 60)
    got = {r["hospital_name"]: r for r in levels.controlled_alerts(monthly_df(spark, spec), "2025-10").collect()}
    chances = {}
    for h, months in spec.items():
        before = months_before(months, 2025, 10, 6)
        if (2025, 10) in months and before:
            n, d = months[2025, 10]
            every, died = n + sum(x for x, _ in before), d + sum(x for _, x in before)
            chances[h] = sum(math.comb(died, k) * math.comb(every - died, n - k) for k in range(d, min(n, died) + 1)) / math.comb(every, n)
    assert set(got) == set(chances) and len(got) > 40
    for h, p in chances.items():
        assert got[h]["p_value"] == pytest.approx(p, rel=1e-9)
        adjusted = min(len(chances) * x / sum(y <= x + 1e-12 for y in chances.values()) for x in chances.values() if x >= p - 1e-12)
        assert got[h]["adjusted_p"] == pytest.approx(adjusted, rel=1e-9)
        assert got[h]["is_alert"] == (adjusted <= 0.1)


def test_steady_rates_are_most_likely(spark):
    spec = made_up(7, 80)
    rows = levels.steady_rates(monthly_df(spark, spec)).collect()
    n, d = [r["total_patients"] for r in rows], [r["deaths"] for r in rows]
    # Two rates of unlike hospitals give a and b back.
    general = rows[0]["general_rate"] / 100
    r = max(rows, key=lambda r: abs(r["mortality_rate"] - r["general_rate"]))
    size = (r["deaths"] - r["steady_rate"] / 100 * r["total_patients"]) / (r["steady_rate"] / 100 - general)
    a, b = size * general, size * (1 - general)
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    likelihood = lambda a, b: sum(beta(k + a, m - k + b) - beta(a, b) for k, m in zip(d, n))
    best = likelihood(a, b)
    assert all(likelihood(a * x, b * y) < best for x, y in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 1.001), (0.999, 0.999), (3, 3), (0.3, 0.3)))
    for r in rows:
        low, high = sorted((r["mortality_rate"], r["general_rate"]))
        assert low - 1e-9 <= r["steady_rate"] <= high + 1e-9


def test_equal_or_deathless_hospitals_get_the_pooled_rate(spark):
    for deaths in (0, 5):
        spec = {f"h{i}": {(2025, 1): (50, deaths)} for i in range(9)}
        for r in levels.steady_rates(monthly_df(spark, spec)).collect():
            assert r["steady_rate"] == pytest.approx(deaths * 2) and r["general_rate"] == pytest.approx(deaths * 2)
    assert levels.steady_rates(monthly_df(spark, {})).count() == 0


def cost(months, runs, penalty=10):
    total = 0
    for a, b in runs:
        n, d = sum(x for x, _ in months[a:b]), sum(x for _, x in months[a:b])
        total += penalty - 2 * sum(k * math.log(k / n) for k in (d, n - d) if k)
    return total


def test_shifts_are_the_cheapest_cut(spark):
    spec = made_up(9, 24, months=11)
    got = {}
    for r in levels.rate_shifts(monthly_df(spark, spec)).orderBy("hospital_name", "run").collect():
        got.setdefault(r["hospital_name"], []).append(r)
    assert set(got) == {h for h, months in spec.items() if months} and any(len(runs) > 1 for runs in got.values())
    for h, runs in got.items():
        months = [spec[h][k] for k in sorted(spec[h])]
        ends = [sum(r["n_months"] for r in runs[:i]) for i in range(len(runs) + 1)]
        cuts = [[0, *c, len(months)] for k in range(4) for c in combinations(range(1, len(months)), k)]
        allowed = [list(zip(c, c[1:])) for c in cuts if len(c) == 2 or all(b - a >= 3 for a, b in zip(c, c[1:]))]
        assert cost(months, list(zip(ends, ends[1:]))) == pytest.approx(min(cost(months, c) for c in allowed), abs=1e-6)
        assert runs[0]["change"] is None and all(r["change"] == pytest.approx(r["mortality_rate"] - q["mortality_rate"]) for q, r in zip(runs, runs[1:]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_census(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    con = duck(path)
    con.register("forecast", R.bed_forecast(spark, path).toPandas())
    known = "a <= DATE '2025-10-31'"
    con.execute("CREATE VIEW s AS SELECT hospital_name, CAST(timezone('UTC', icu_admit_date) AS DATE) AS a, coalesce(CAST(timezone('UTC', icu_discharge_date) AS DATE), DATE '9999-01-01') AS z FROM icu_stays")
    errors = con.sql(
        f"""WITH d AS (SELECT hospital_name, CAST(date AS DATE) AS date, forecast_census AS f FROM forecast),
        t AS (SELECT d.hospital_name, date, f, count(*) FILTER (WHERE a <= date AND z >= date) AS truth, count(*) FILTER (WHERE {known} AND z >= DATE '2025-10-31') AS last
              FROM d JOIN s USING (hospital_name) GROUP BY ALL)
        SELECT sum((f - truth) ^ 2), sum((last - truth) ^ 2), count(*), min(f) FROM t"""
    ).fetchall()[0]
    hospitals = con.sql(f"SELECT count(DISTINCT hospital_name) FROM s WHERE {known}").fetchall()[0][0]
    assert errors[0] < errors[1] and errors[2] == 14 * hospitals and errors[3] >= 0


def test_rolling_patients_are_near_the_true_numbers(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    got = {(r["hospital_name"], r["month"]): r for r in R.rolling_patients(spark, path).collect()}
    true = duck(path).sql(
        """WITH s AS (SELECT hospital_name, patient_id, CAST(date_trunc('month', timezone('UTC', icu_discharge_date)) AS DATE) AS month FROM icu_stays WHERE icu_discharge_date IS NOT NULL),
        m AS (SELECT DISTINCT hospital_name, month FROM s)
        SELECT m.hospital_name, m.month, count(*), count(DISTINCT patient_id) FROM m JOIN s ON s.hospital_name IS NOT DISTINCT FROM m.hospital_name
        AND s.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(true)
    off = 0
    for h, month, stays, patients in true:
        r = got[h, month if isinstance(month, dt.date) else cal.as_date(month)]
        assert r["stays"] == stays and abs(r["patients"] - patients) <= max(2, 0.15 * patients)
        off += abs(r["patients"] - patients) > max(1, 0.05 * patients)
    assert off <= 0.01 * len(true)

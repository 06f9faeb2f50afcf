import datetime as dt

import pytest
from fixtures import MODEL_FIRES, MODEL_HOSPITALS, expected_stays, monthly_df, months_of, shift_months, stay, stays_df, ts

from wardstat.operators import alerts, messages

AS_OF = dt.date(2025, 11, 15)


@pytest.fixture(scope="module")
def inputs(spark):
    monthly = monthly_df(spark, {h: m for h, (_, m) in MODEL_HOSPITALS.items()})
    stays = expected_stays(spark, {h: e for h, (e, _) in MODEL_HOSPITALS.items()})
    return monthly, stays


def _fired(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["hospital_name"], set()).add(int(r["model_id"][5:]))
    return out


def test_every_model_fires_as_expected(inputs):
    monthly, stays = inputs
    got = _fired(alerts.evaluate_models(monthly, stays, AS_OF))
    for h, want in MODEL_FIRES.items():
        assert got.get(h, set()) == want, h


def test_spike_thresholds(inputs):
    monthly, stays = inputs
    rows = {r["model_id"]: r for r in alerts.evaluate_models(monthly, stays, AS_OF).filter("hospital_name = 'spike'").collect()}
    want = {
        "model1": 3, "model2": 3, "model9": 3, "model10": 3,
        "model3": 3.2440, "model11": 3.2440, "model4": 3.0477, "model12": 3.0477,
        "model5": 0.6, "model6": 0.6, "model7": 0.6488, "model8": 0.6095, "model13": 2,
    }
    for m, t in want.items():
        assert rows[m]["threshold"] == pytest.approx(t, abs=1e-4), m
    assert rows["model5"]["smr"] == pytest.approx(1.8)
    assert rows["model1"]["smr"] is None
    assert rows["model13"]["trend_info"]["month1"] == "2025-09"
    assert [e["mortality_rate"] for e in rows["model10"]["last_6_months_mortality"]] == [3.0, 2.0, 3.0, 2.0, 3.0, 9.0]


def test_model10_order_and_ranks(inputs):
    monthly, stays = inputs
    rows = alerts.model_alerts(monthly, stays, "model10", AS_OF).orderBy("rank").collect()
    assert [r["hospital_name"] for r in rows] == ["small_n", "spike", "no_prev", "single"]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]
    assert "trend_info" not in alerts.model_alerts(monthly, stays, "model10", AS_OF).columns


def test_gate_keeps_a_subset_and_reranks(inputs):
    monthly, stays = inputs
    gated = alerts.evaluate_models(monthly, stays, AS_OF, gated=True)
    plain = alerts.evaluate_models(monthly, stays, AS_OF)
    g = {(r["model_id"], r["hospital_name"]) for r in gated.collect()}
    p = {(r["model_id"], r["hospital_name"]) for r in plain.collect()}
    assert g <= p
    m10 = gated.filter("model_id = 'model10'").orderBy("rank").collect()
    assert [(r["hospital_name"], r["rank"]) for r in m10] == [("spike", 1), ("no_prev", 2)]


# Made-up deaths of this month and the one before: the gate asks for an increase of more than two.
GATE_CASES = {(2, 0): True, (3, 1): True, (2, 13): True, (3, 0): False, (5, 2): False, (0, 0): True, (41, 40): True, (42, 40): True, (43, 40): False}


def test_gate_audit_tells_which_increases_are_too_small(spark):
    monthly = monthly_df(spark, {f"{c} after {p}": months_of(2025, {10: p, 11: c}) for c, p in GATE_CASES} | {"new": months_of(2025, {11: 9})})
    got = {(r["current_deaths"], r["previous_deaths"]): (r["increase"], r["excluded"]) for r in messages.gate_audit(monthly, AS_OF).collect()}
    assert got == {(c, p): (c - p, dropped) for (c, p), dropped in GATE_CASES.items()}


def test_the_gate_drops_alerts_with_small_increases(spark):
    # The deaths of all hospitals are above a baseline of 0 to 40 deaths, so model 9 fires for each: only the rate of October is low.
    rising = {(c, p): dropped for (c, p), dropped in GATE_CASES.items() if c > p}
    monthly = monthly_df(spark, {f"{c} after {p}": {(2025, 10): (1000, p), (2025, 11): (100, c)} for c, p in rising})
    stays = expected_stays(spark, {"none": 0.1})
    fired = {r["hospital_name"] for r in alerts.evaluate_models(monthly, stays, AS_OF, ["model9"]).collect()}
    kept = {r["hospital_name"] for r in alerts.evaluate_models(monthly, stays, AS_OF, ["model9"], gated=True).collect()}
    assert len(fired) == len(rising) and kept == {f"{c} after {p}" for (c, p), dropped in rising.items() if not dropped}


def test_live_month_when_no_hospital_has_it(spark):
    monthly = monthly_df(spark, {"no_current": months_of(2025, {8: 1, 9: 1, 10: 9})})
    rows = [stay("no_current", ts("2025-11-03T10:00"), None, None, 0.05, f"p{i}") for i in range(95)]
    rows += [stay("no_current", ts("2025-11-04T10:00"), ts("2025-11-06T10:00"), "Death", 0.05, f"d{i}") for i in range(5)]
    stays = stays_df(spark, rows)
    out = alerts.model_alerts(monthly, stays, "model10", AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert r["threshold"] == 1.0 and r["mortality_rate"] == 5.0 and r["deaths"] == 5
    assert [e["mortality_rate"] for e in r["last_6_months_mortality"]] == [0.0, 0.0, 1.0, 1.0, 9.0, 5.0]
    resolved = alerts.current_month_resolve(monthly, stays, AS_OF).collect()
    assert resolved[0]["source"] == "live"

    # Once any hospital has a stored November row, the live month is no longer used.
    other = monthly_df(spark, {"no_current": months_of(2025, {8: 1, 9: 1, 10: 9}), "other": months_of(2025, {11: 1})})
    assert alerts.model_alerts(other, stays, "model10", AS_OF).count() == 0
    src = {r["hospital_name"]: r["source"] for r in alerts.current_month_resolve(other, stays, AS_OF).collect()}
    assert src == {"no_current": "none", "other": "stored"}


def test_year_end_shift_gives_the_same_alerts(spark):
    spec = shift_months({h: m for h, (_, m) in MODEL_HOSPITALS.items()}, 2)
    monthly = monthly_df(spark, spec)
    stays = expected_stays(spark, {h: e for h, (e, _) in MODEL_HOSPITALS.items()})
    got = _fired(alerts.evaluate_models(monthly, stays, dt.date(2026, 1, 15)))
    for h, want in MODEL_FIRES.items():
        assert got.get(h, set()) == want, h


def test_audit_agrees_with_alerts(inputs):
    monthly, stays = inputs
    audit = alerts.model_audit(monthly, stays, AS_OF)
    assert audit.count() == 10 * 12
    fired = {(r["hospital_name"], r["model_id"]) for r in audit.filter("fires").collect()}
    alerted = {(r["hospital_name"], r["model_id"]) for r in alerts.evaluate_models(monthly, stays, AS_OF).collect()}
    assert fired == {a for a in alerted if a[1] != "model13"}
    assert audit.filter("fires AND (threshold IS NULL OR value IS NULL)").count() == 0


def test_backtest_equals_one_evaluation_per_month(spark):
    monthly = monthly_df(spark, {h: m for h, (_, m) in MODEL_HOSPITALS.items()})
    stays = expected_stays(spark, {h: e for h, (e, _) in MODEL_HOSPITALS.items()})
    got = {(r["period"], r["hospital_name"], r["rank"], r["threshold"]) for r in alerts.backtest(monthly, stays, "2025-06", "2025-11").collect()}
    want = set()
    for m in range(6, 12):
        last = (dt.date(2025, m + 1, 1) if m < 12 else dt.date(2026, 1, 1)) - dt.timedelta(days=1)
        visible = monthly.filter(f"year * 12 + month <= {2025 * 12 + m}")
        for r in alerts.model_alerts(visible, stays, "model10", last).collect():
            want.add((r["current_period"], r["hospital_name"], r["rank"], r["threshold"]))
    assert got == want and got


def test_a_replay_reads_stays_only_from_unstored_months(spark, monkeypatch):
    monthly = monthly_df(spark, {"h": months_of(2025, {m: m for m in range(1, 11)})})
    stays = stays_df(spark, [stay("h", ts("2025-04-03T10:00"), None)])
    asked, cohort = [], alerts.live_cohort
    monkeypatch.setattr(alerts, "live_cohort", lambda rows, first, last: asked.append(last - first + 1) or cohort(rows, first, last))
    alerts.backtest(monthly, stays)
    assert asked == []
    alerts.backtest(monthly.filter("month NOT IN (4, 6)"), stays)
    assert asked == [3]

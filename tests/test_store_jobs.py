import datetime as dt
import json
import logging
import os
import tempfile

import pytest
from fixtures import T0, stay, stays_df, ts

from wardstat.jobs import alerting, publishing
from wardstat.operators import mortality
from wardstat.sources import schemas


def _nulls_first(t):
    return tuple((x is not None, 0 if x is None else x) for x in t)


def table(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_nulls_first)


def test_daily_rollup_is_unrounded_and_only_for_known_hospitals(spark):
    daily = spark.createDataFrame(
        [("A", dt.date(2025, 10, 1), 1, 1, 100.0, T0), ("A", dt.date(2025, 10, 31), 2, 0, 0.0, T0), ("Z", dt.date(2025, 10, 3), 4, 4, 100.0, T0)],
        schemas.DAILY,
    )
    monthly = spark.createDataFrame([("A", 2025, 9, 1, 0, 0.0, T0)], schemas.MONTHLY)
    got = mortality.daily_to_monthly(daily, monthly, "2025-10-31").collect()
    assert [(r["hospital_name"], r["total_patients"], r["deaths"]) for r in got] == [("A", 3, 1)]
    assert got[0]["mortality_rate"] == pytest.approx(100 / 3)


def test_published_and_quarantined_stays_make_up_all_rows(spark):
    # Made-up stays: one in two copies, one unsound.
    rows = [stay("A", ts("2025-11-02T05:00"), None, None, 0.1, "p", ts(f"2025-11-0{d}T00:00")) for d in (3, 5)]
    stays = stays_df(spark, rows + [stay(None, ts("2025-11-02T05:00"), None, None, 0.1, "q")])
    folder = tempfile.mkdtemp(prefix="run-publish-")
    for _ in range(2):
        got = publishing.publish_stays(stays, folder).collect()
        assert [(r["patient_id"], r["n_rows"], r["last_loaded_at"]) for r in got] == [("p", 2, ts("2025-11-05T00:00"))]
        assert [r["problem"] for r in spark.read.parquet(f"{folder}/quarantine").collect()] == ["no_hospital"]


def test_dashboard_records(spark):
    from fixtures import MODEL_HOSPITALS, expected_stays, monthly_df

    monthly = monthly_df(spark, {h: m for h, (_, m) in MODEL_HOSPITALS.items()})
    stays = expected_stays(spark, {h: e for h, (e, _) in MODEL_HOSPITALS.items()})
    stays = stays.union(stays_df(spark, [stay(None, ts("2025-11-02T05:00"), ts("2025-11-03T08:00"), "Home", None, "made up")]))
    path = os.path.join(tempfile.mkdtemp(prefix="run-dashboard-"), "records.json")
    got = {(r["resource"], r["name"]): json.loads(r["json"]) for r in publishing.dashboard_export(monthly, stays, path, as_of="2025-11-15").collect()}
    assert [r["hospital_name"] for r in got["alerts", "model10"]["results"]] == ["small_n", "spike", "no_prev", "single"]
    assert {n for kind, n in got if kind == "alerts"} == {f"model{i}" for i in range(1, 14)}
    assert [m["month_name"] for m in got["raw_data", "tie"]] == ["August", "September", "October", "November"]
    assert [d["date"] for d in got["bed_days", None]["daily_pbd"]] == ["2025-11-02", "2025-11-03"]
    quiet = publishing.dashboard_export(monthly.filter("hospital_name = 'flat'"), stays, path + "-quiet", as_of="2025-11-15")
    assert all(json.loads(r["json"])["results"] == [] for r in quiet.filter("resource = 'alerts'").collect())


def test_month_end_days():
    from wardstat.functions.calendar import is_month_end

    assert is_month_end(dt.date(2024, 2, 29)) and is_month_end(dt.date(2025, 10, 31))
    assert not is_month_end(dt.date(2024, 2, 28))


def test_outbox_digest_and_all_clear(spark):
    from fixtures import MODEL_HOSPITALS, expected_stays, monthly_df

    monthly = monthly_df(spark, {h: m for h, (_, m) in MODEL_HOSPITALS.items()})
    stays = expected_stays(spark, {h: e for h, (e, _) in MODEL_HOSPITALS.items()})
    outbox = os.path.join(tempfile.mkdtemp(prefix="run-outbox-"), "outbox")
    rows = sorted(alerting.alert_digest(monthly, stays, outbox, "model10", "2025-11-15").collect(), key=lambda r: r["rank"])
    assert [(r["kind"], r["rank"], r["hospital_name"]) for r in rows] == [
        ("header", 0, None), ("alert", 1, "spike"), ("alert", 2, "no_prev"), ("summary", 3, None)
    ]
    assert "9.00%" in rows[1]["text"] and "3.00%" in rows[1]["text"]
    assert "2 alert(s), 11 deaths" in rows[3]["text"]
    smr = sorted(alerting.alert_digest(monthly, stays, outbox, "model5", "2025-11-15").collect(), key=lambda r: r["rank"])
    assert "SMR" in smr[1]["text"] and "%" not in smr[1]["text"].split("threshold ")[1].split("\n")[0]
    quiet = alerting.alert_digest(monthly.filter("hospital_name = 'flat'"), stays, outbox, "model10", "2025-11-15").collect()
    assert [(r["kind"], r["rank"]) for r in quiet] == [("all_clear", 1)]
    run = sorted(alerting.alert_run(monthly, stays, outbox + "-runs", "model10", "2025-11-15").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in run] == [0, 1, 2] and all(r["alert_count"] == 2 for r in run)
    assert run[0]["deaths"] == 11 and run[0]["mortality_rate"] == pytest.approx(5.5)


@pytest.mark.parametrize("model, value", [("model1", "5 deaths above 2.00 deaths"), ("model5", "SMR 0.50 above 0.20"), ("model10", "mortality rate 5.00% above 2.00%")])
def test_messages_name_the_metric_and_show_months_without_a_rate(spark, model, value):
    # Made-up months: September has no rate.
    rows = [("A", 2025, m, 100, d, r, T0) for m, d, r in [(8, 2, 2.0), (9, 1, None), (10, 1, 1.0), (11, 5, 5.0)]]
    monthly = spark.createDataFrame(rows, schemas.MONTHLY)
    stays = stays_df(spark, [stay("A", ts("2024-01-01T00:00"), ts("2024-01-02T00:00"), None, 0.1)])
    outbox = os.path.join(tempfile.mkdtemp(prefix="run-outbox-"), "outbox")
    run = {r["rank"]: r["message"] for r in alerting.alert_run(monthly, stays, outbox, model, "2025-11-15").collect()}
    assert value in run[1]
    digest = {r["rank"]: r["text"] for r in alerting.alert_digest(monthly, stays, outbox + "-digest", model, "2025-11-15").collect()}
    months = "2025-06 0.00%, 2025-07 0.00%, 2025-08 2.00%, 2025-09 no rate, 2025-10 1.00%, 2025-11 5.00%"
    assert months in digest[1]


def test_csv_export_quotes_fields(spark):
    # A made-up hospital name with a comma and quotes.
    name = 'St. "Quoted", North'
    monthly = spark.createDataFrame(
        [(name, 2025, m, 100, d, float(d), T0) for m, d in [(8, 1), (9, 1), (10, 1), (11, 5)]], schemas.MONTHLY
    )
    stays = stays_df(spark, [stay(name, ts("2024-01-01T00:00"), ts("2024-01-02T00:00"), None, 0.1)])
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "alerts.csv")
    fields = alerting.alerts_csv(monthly, stays, path, "model10", "2025-11-15").collect()
    assert fields[0]["hospital"] == '"St. ""Quoted"", North"'
    assert fields[0]["mortality_rate"] == "5.00" and fields[0]["month1"] == "0.00"
    lines = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-")).splitlines()
    assert lines[0] == "hospital,current_period,deaths,mortality_rate,value,threshold,status,month1,month2,month3,month4,month5,month6"
    assert lines[1] == ",".join(fields[0][c] for c in lines[0].split(",")) and lines[1].startswith('"St. ""Quoted"", North",2025-11,5,')


def test_results_json_parses(spark):
    monthly = spark.createDataFrame(
        [("A", 2025, 1, 10, 1, 10.0, T0), ("A", 2025, 2, 10, 2, None, T0), ("B", 2025, 3, 10, 0, 0.0, T0)], schemas.MONTHLY
    )
    path = os.path.join(tempfile.mkdtemp(prefix="run-json-"), "series.json")
    got = {r["hospital_name"]: json.loads(r["json"]) for r in alerting.results_json(monthly, path, "2025-01-01", "2025-12-31").collect()}
    assert [p["date"] for p in got["A"]["monthly_data"]] == ["2025-01-01", "2025-02-01"]
    assert got["A"]["monthly_data"][1]["mortality_rate"] is None
    assert got["A"]["statistics"] == {"avg_mortality_rate": None, "std_deviation": 0.0, "threshold_3sd": None}
    assert got["B"]["statistics"]["threshold_3sd"] == 0.0

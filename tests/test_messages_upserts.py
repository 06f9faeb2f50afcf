"""Alert messages where rates are unknown, and the upserts of stored tables compared row by row."""

import os
import tempfile

import pytest
from fixtures import MODEL_HOSPITALS, expected_stays, monthly_df

from wardstat.jobs import alerting
from wardstat.operators import limits, mortality
from wardstat.operators.alerts import MODEL_LABELS
from wardstat.plans import jobs as J
from wardstat.sources.tables import Tables


@pytest.mark.parametrize("model", sorted(MODEL_LABELS))
def test_every_message_has_text_without_any_rate(spark, model):
    """First some hospitals lack their rates, then all do; models that test rates then find nothing."""
    monthly = monthly_df(spark, {h: months for h, (_, months) in MODEL_HOSPITALS.items()})
    stays = expected_stays(spark, {h: p for h, (p, _) in MODEL_HOSPITALS.items()})
    outbox = tempfile.mkdtemp(prefix="run-outbox-")
    for known in ("hospital_name < 's'", "false") if model == "model1" else ("false",):
        rows = monthly.selectExpr("* EXCEPT (mortality_rate)", f"CASE WHEN {known} THEN mortality_rate END AS mortality_rate").select(*monthly.columns)
        digest = alerting.alert_digest(rows, stays, outbox, model, "2025-11-15").collect()
        run = alerting.alert_run(rows, stays, outbox + "/runs", model, "2025-11-15").collect()
        assert digest and run and all(r["text"] for r in digest) and all(r["message"] for r in run)
        if model == "model1" and known == "false":
            assert len(digest) > 2 and all("no rate" in r["text"] for r in digest if r["kind"] != "header")
            assert all("no rate" in r["message"] for r in run)


@pytest.mark.parametrize("name, table, stamp", [("monthly_upsert", "monthly", "created_at"), ("daily_upsert", "daily", "created_at"), ("statistics_upsert", "limits", "last_updated")])
def test_an_upsert_replaces_its_keys_and_keeps_all_other_rows(spark, data_root, name, table, stamp):
    path = os.path.join(data_root, "sf0.01")
    tables = Tables(spark, path)
    stored = getattr(tables, table)()
    got = getattr(J, name)(spark, path)
    key = {"monthly": ["hospital_name", "year", "month"], "daily": ["hospital_name", "date"], "limits": ["hospital_name"]}[table]
    fresh = {
        "monthly": lambda: mortality.month_mortality_all(tables.stays(), 2025, 10),
        "daily": lambda: mortality.daily_mortality(tables.stays()).filter("hospital_name IS NOT NULL"),
        "limits": lambda: limits.hospital_statistics(tables.monthly()),
    }[table]()
    rows = lambda df: {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
    old, new, after = rows(stored), rows(fresh), rows(got)
    assert set(after) == set(old) | set(new) and got.count() == len(after) and new
    for k, row in after.items():
        want = new.get(k, old.get(k))
        assert all(row[c] == pytest.approx(want[c]) if isinstance(want[c], float) else row[c] == want[c] for c in want if c != stamp)
        assert k not in old or (row[stamp] == old[k][stamp]) == (k not in new), "only rows written anew get a new time"

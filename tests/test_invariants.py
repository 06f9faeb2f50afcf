"""Laws that hold whatever the data: rounding rules, partition independence, model equivalences."""

import os
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from wardstat.functions.columns import fixed2, fixed2_ties_up, rate_2dp
from wardstat.operators import alerts, mortality
from wardstat.sources.tables import Tables


def test_rate_matches_numpy_rounding_on_every_small_pair(spark):
    pairs = [(d, n) for n in range(1, 301) for d in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "d long, n long")
    got = {(r["d"], r["n"]): r["rate"] for r in df.select("d", "n", rate_2dp("d", "n").alias("rate")).collect()}
    for d, n in pairs:
        assert got[(d, n)] == float(np.round(d / n * 100, 2)), (d, n)


def test_two_decimal_text_follows_the_exact_binary_value(spark):
    rng = random.Random(7)
    values = [k / 8 for k in range(-40, 41)] + [k / 1000 for k in range(0, 2001, 7)]
    values += [rng.uniform(-500, 500) for _ in range(500)] + [0.005, 1.005, 2.675, 1e-9, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", fixed2("x").alias("even"), fixed2_ties_up("x").alias("up")).collect():
        exact = Decimal(r["x"])
        even = exact.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        up = exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["even"] == f"{even:.2f}", r["x"]
        assert r["up"] == f"{up:.2f}", r["x"]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    stays = Tables(spark, sf001).stays()
    def rows(df):
        return sorted(mortality.monthly_mortality(df).collect(), key=repr)

    base = rows(stays)
    assert rows(stays.repartition(37, "patient_id")) == base
    assert rows(stays.coalesce(1)) == base


@pytest.mark.parametrize("smr_model, rate_model", [("model5", "model9"), ("model6", "model10"), ("model7", "model11"), ("model8", "model12")])
def test_smr_models_flag_the_rate_models_hospitals_with_a_positive_expected_fraction(spark, data_root, smr_model, rate_model):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    monthly, stays = t.monthly(), t.stays()
    positive = {r["hospital_name"] for r in mortality.expected_rate(stays).filter("expected_death_percentage > 0").collect()}
    by_smr = {r["hospital_name"] for r in alerts.model_alerts(monthly, stays, smr_model).collect()}
    by_rate = {r["hospital_name"] for r in alerts.model_alerts(monthly, stays, rate_model).collect()}
    assert by_smr == by_rate & positive

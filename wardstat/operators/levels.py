"""The level of a hospital's mortality: where it shifts, how steady it is, and whether a month stands out."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions import calendar as cal
from wardstat.functions.columns import TOLERANCE, first_of_month, month_index
from wardstat.functions.ordering import with_position

H = "hospital_name"
SOUND = "deaths BETWEEN 0 AND total_patients"


def chance_of_as_many(deaths: Column, patients: Column, all_deaths: Column, all_patients: Column) -> Column:
    """The chance that ``deaths`` or more are among ``patients`` picked from ``all_patients``, of whom ``all_deaths`` died.

    Each count's weight follows from its neighbour's, starting with 1 at
    ``deaths``; the weights of all counts add up to what they are shares of.
    """
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))

    def total(counts: Column, ratio) -> Column:
        def add(so_far, k):
            weight = so_far["weight"] * ratio(k)
            return F.struct(weight.alias("weight"), (so_far["sum"] + weight).alias("sum"))

        return F.aggregate(counts, start, add)["sum"]

    def up(k: Column) -> Column:  # from k - 1 to k
        return (all_deaths - k + 1) * (patients - k + 1) / (k * (all_patients - all_deaths - patients + k).cast("double"))

    least, most = F.greatest(F.lit(0), patients - (all_patients - all_deaths)), F.least(patients, all_deaths)
    none = F.array().cast("array<bigint>")
    above = total(F.when(deaths < most, F.sequence(deaths + 1, most)).otherwise(none), up)
    below = total(F.when(deaths > least, F.sequence(deaths, least + 1, F.lit(-1))).otherwise(none), lambda k: 1 / up(k))
    return F.when(above == math.inf, 1.0).otherwise((1 + above) / (1 + above + below))


def controlled_alerts(monthly: DataFrame, month: str = "2025-10", q: float = 0.1, baseline: int = 6) -> DataFrame:
    """Hospitals whose deaths in a month exceed what their latest earlier months explain, with a share of at most ``q`` false alerts.

    Each hospital gets an exact probability; the step-up rule of Benjamini and
    Hochberg then compares them all. Hospitals are ranked in slices, so they never meet in one task.
    """
    at = cal.parse_month(month)
    rows = monthly.filter(SOUND).withColumn("_m", month_index("year", "month")).filter(F.col("_m") <= at)
    latest = Window.partitionBy(H).orderBy("_m").rowsBetween(-baseline, -1)
    sums = rows.withColumns({"baseline_patients": F.sum("total_patients").over(latest), "baseline_deaths": F.sum("deaths").over(latest)})
    d, n, more_d, more_n = (F.col(c) for c in ("deaths", "total_patients", "baseline_deaths", "baseline_patients"))
    tested = sums.filter((F.col("_m") == at) & more_n.isNotNull()).withColumn("p_value", chance_of_as_many(d, n, d + more_d, n + more_n))

    ranked = with_position(tested, ["p_value", H])
    values = ranked.groupBy("p_value").agg(F.max("seq").alias("k")).withColumn("slice", F.floor(F.col("k") / 10_000)).checkpoint()
    values = values.withColumn("value", F.col("p_value") * ranked.count() / F.col("k"))
    after = Window.orderBy("slice").rowsBetween(1, Window.unboundedFollowing)  # a row for each slice
    later = values.groupBy("slice").agg(F.min("value").alias("lowest")).select("slice", F.min("lowest").over(after).alias("later"))
    own = F.min("value").over(Window.partitionBy("slice").orderBy("k").rowsBetween(0, Window.unboundedFollowing))
    adjusted = values.join(F.broadcast(later), "slice").select("p_value", F.least(own, "later").alias("adjusted_p"))
    return ranked.join(adjusted, "p_value").select(
        H, "total_patients", "deaths", "baseline_patients", "baseline_deaths", "p_value", "adjusted_p", (F.col("adjusted_p") <= q).alias("is_alert")
    )


def fit_beta(deaths: np.ndarray, survivors: np.ndarray, patients: np.ndarray) -> tuple[float, float] | None:
    """The beta distribution (a, b) that makes the deaths of all hospitals most likely; None if no finite one does.

    Each argument tells how many hospitals have more than 0, 1, 2, ... of these.
    For a given a + b, the likelihood has one peak; a + b follows from where the
    slope along these peaks turns from up to down.
    """
    if not deaths.sum() or not survivors.sum():
        return None
    j = [np.arange(len(x), dtype=float) for x in (deaths, survivors, patients)]

    def peak(size: float) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            mean = (low + high) / 2
            rising = (deaths / (size * mean + j[0])).sum() > (survivors / (size * (1 - mean) + j[1])).sum()
            low, high = (mean, high) if rising else (low, mean)
        return (low + high) / 2

    def slope(log_size: float) -> float:
        size = math.exp(log_size)
        mean = peak(size)
        parts = mean * deaths / (size * mean + j[0]), (1 - mean) * survivors / (size * (1 - mean) + j[1]), -patients / (size + j[2])
        # What all three have in common at j = 0 cancels out exactly; the rest is summed without loss.
        return math.fsum(x for part in parts for x in part[1:]) + (deaths[0] + survivors[0] - patients[0]) / size

    grid = np.arange(-12.0, 21.0, 1.0)
    slopes = [slope(g) for g in grid]
    turns = [i for i in range(len(grid) - 1) if slopes[i] > 0 >= slopes[i + 1]]
    if not turns:
        return None
    low, high = grid[turns[-1]], grid[turns[-1] + 1]
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    size = math.exp((low + high) / 2)
    return size * peak(size), size * (1 - peak(size))


def steady_rates(monthly: DataFrame, start: str = "2024-11", end: str = "2025-10") -> DataFrame:
    """Each hospital's mortality over a range of months, drawn towards the general level the more, the fewer patients it had."""
    rows = monthly.filter(SOUND).filter(month_index("year", "month").between(cal.parse_month(start), cal.parse_month(end)))
    totals = rows.groupBy(H).agg(F.sum("total_patients").alias("total_patients"), F.sum("deaths").alias("deaths")).filter("total_patients > 0").checkpoint()

    def having_more(count: str) -> np.ndarray:
        # Different counts add up to the patients at most, so few of them are different: 45,000 for a billion patients.
        found = totals.groupBy(F.expr(count).alias("x")).count().toPandas()
        hospitals = np.bincount(found["x"], found["count"]) if len(found) else np.zeros(1)
        return hospitals.sum() - np.cumsum(hospitals)[:-1] if len(hospitals) > 1 else np.zeros(1)

    fit = fit_beta(having_more("deaths"), having_more("total_patients - deaths"), having_more("total_patients"))
    d, n = F.col("deaths"), F.col("total_patients")
    if fit:
        steady, general = (d + fit[0]) / (n + sum(fit)), fit[0] / sum(fit)
    else:
        sums = totals.agg(F.sum("deaths"), F.sum("total_patients")).first()
        general = (sums[0] or 0) / (sums[1] or 1)
        steady = F.lit(general)
    return totals.select(H, n, d, (d / n * 100).alias("mortality_rate"), (steady * 100).alias("steady_rate"), F.lit(general * 100).alias("general_rate"))


def best_runs(patients: Column, deaths: Column, penalty: float, least: int) -> Column:
    """Cut months into runs of one death rate each, at the lowest sum of costs and ``penalty`` for each run.

    ``patients`` and ``deaths`` are running sums over the months, with a 0 before the first.
    The result has the number of the month that each run begins with. The best cut up to a month
    extends the best cut up to one of the months before; fewer than ``least`` months are one run.
    """
    none = F.array().cast("array<int>")

    def part(count: Column, of: Column) -> Column:
        return F.when(count > 0, count * F.log(count / of)).otherwise(0.0)

    def longer(cuts: Column, end: Column) -> Column:
        def begun_at(start: Column) -> Column:
            n, d = (F.get(sums, end) - F.get(sums, start) for sums in (patients, deaths))
            cut = F.get(cuts, start)
            return F.struct((cut["cost"] - 2 * (part(d, n) + part(n - d, n)) + penalty).alias("cost"), F.array_append(cut["begins"], start).alias("begins"))

        best = F.array_min(F.transform(F.sequence(F.lit(0), F.greatest(end - least, F.lit(0))), begun_at))
        return F.array_append(cuts, F.when(end >= least, best).otherwise(F.struct(F.lit(math.inf).alias("cost"), none.alias("begins"))))

    months = F.size(patients) - 1
    cuts = F.aggregate(F.sequence(F.lit(1), months), F.array(F.struct(F.lit(0.0).alias("cost"), none.alias("begins"))), longer)
    return F.when(months < 2 * least, F.array(F.lit(0))).otherwise(F.get(cuts, months)["begins"])


def rate_shifts(monthly: DataFrame, penalty: float = 10, min_months: int = 3) -> DataFrame:
    """Runs of months in which a hospital's mortality kept one level, found by dynamic programming over its series."""
    so_far = Window.partitionBy(H).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    rows = monthly.filter(SOUND).filter("total_patients > 0").withColumn("_m", month_index("year", "month"))
    sums = F.struct("_m", first_of_month("year", "month").alias("day"), F.sum("total_patients").over(so_far).alias("n"), F.sum("deaths").over(so_far).alias("d"))
    series = rows.select(H, sums.alias("month")).groupBy(H).agg(F.array_sort(F.collect_list("month")).alias("months"))  # a row for each stored month
    zero = F.array(F.lit(0).cast("long"))
    series = series.select(H, "months.day", F.concat(zero, "months.n").alias("n"), F.concat(zero, "months.d").alias("d"))
    begins = series.withColumn("begins", best_runs(F.col("n"), F.col("d"), penalty, min_months))
    # An outer explode, since for a plain one Spark first looks for cuts without runs, and finds all cuts twice.
    runs = begins.select(H, "day", "n", "d", "begins", F.posexplode_outer("begins").alias("at", "start"))
    end = F.coalesce(F.get("begins", F.col("at") + 1), F.size("day"))
    total, died = (F.get(c, end) - F.get(c, F.col("start")) for c in ("n", "d"))
    levels = runs.select(
        H,
        (F.col("at") + 1).alias("run"),
        F.get("day", F.col("start")).alias("first_month"),
        F.get("day", end - 1).alias("last_month"),
        (end - F.col("start")).cast("long").alias("n_months"),
        total.alias("total_patients"),
        died.alias("deaths"),
        (died / total * 100).alias("mortality_rate"),
    )
    before = F.lag("mortality_rate").over(Window.partitionBy(H).orderBy("run"))
    return levels.withColumn("change", F.col("mortality_rate") - before)


def limit_versions(monthly: DataFrame) -> DataFrame:
    """Each hospital's limit, the mean and 3 population SD of its rates so far, as it stood after each stored month.

    A version holds from the month after until the next stored month has ended. A missing rate leaves the limit NULL.
    """
    so_far = Window.partitionBy(H).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("mortality_rate")
    limit = F.when(F.count(rate).over(so_far) == F.count(F.lit(1)).over(so_far), F.avg(rate).over(so_far) + 3 * F.stddev_pop(rate).over(so_far))
    valid_from = F.add_months(first_of_month("year", "month"), 1)
    rows = monthly.withColumn("_m", month_index("year", "month")).select(H, "_m", limit.alias("threshold"), valid_from.alias("valid_from"))
    return rows.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(Window.partitionBy(H).orderBy("_m")), 1)).drop("_m")


def breaches_of_versions(daily: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored days above the limit that was valid on them. Days and versions are merged in the order of time."""
    columns = ["total_patients", "deaths", "mortality_rate"]
    changes = versions.select(H, F.col("valid_from").alias("date"), F.struct("threshold", "valid_from").alias("version"))
    latest = F.last("version", ignorenulls=True).over(Window.partitionBy(H).orderBy("date", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    merged = daily.select(H, "date", *columns).unionByName(changes, allowMissingColumns=True).withColumn("valid", latest)
    above = F.col("version").isNull() & (F.col("mortality_rate") - F.col("valid.threshold") > TOLERANCE)
    return merged.filter(above).select(H, "date", *columns, "valid.threshold", "valid.valid_from")


# Reference SQL (DuckDB) with the default arguments.
BREACH_REPLAY_SQL = """
SELECT d.hospital_name, d.date, d.total_patients, d.deaths, d.mortality_rate, l.threshold, l.valid_from FROM daily_cache d,
LATERAL (SELECT CASE WHEN count(*) = count(m.mortality_rate) THEN avg(m.mortality_rate) + 3 * stddev_pop(m.mortality_rate) END AS threshold,
                CAST(max(make_date(m.year, m.month, 1)) + INTERVAL 1 MONTH AS DATE) AS valid_from
         FROM monthly_cache m WHERE m.hospital_name = d.hospital_name AND make_date(m.year, m.month, 1) < date_trunc('month', d.date)) l
WHERE d.mortality_rate - l.threshold > 1e-9
"""

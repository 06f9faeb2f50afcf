"""Small hand-built tables for the tests. All hospitals and stays here are made up."""

from __future__ import annotations

import datetime as dt

from wardstat.sources import schemas

T0 = dt.datetime(2025, 1, 1, 0, 0)


def monthly_rows(spec: dict[str, dict[tuple[int, int], tuple[int, int]]]) -> list[tuple]:
    """{hospital: {(year, month): (stays, deaths)}} to stored monthly rows with 2-dp rates."""
    out = []
    for h, months in spec.items():
        for (y, m), (n, d) in months.items():
            out.append((h, y, m, n, d, round(d / n * 100, 2) if n else 0.0, T0))
    return out


def monthly_df(spark, spec):
    return spark.createDataFrame(monthly_rows(spec), schemas.MONTHLY)


def stay(h, admit, discharge, disposition=None, expected=None, patient="p", loaded=None):
    return (patient, None, None, h, admit, discharge, disposition, expected, loaded or (discharge or admit or T0))


def stays_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STAYS)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def months_of(year: int, values: dict[int, int], stays: int = 100) -> dict[tuple[int, int], tuple[int, int]]:
    return {(year, m): (stays, d) for m, d in values.items()}


# The model fixture: deaths out of 100 stays per month of 2025 (as_of 2025-11-15).
MODEL_HOSPITALS = {
    "spike": (0.05, months_of(2025, {5: 2, 6: 3, 7: 2, 8: 3, 9: 2, 10: 3, 11: 9})),
    "flat": (0.05, months_of(2025, {m: 4 for m in range(5, 12)})),
    "tie": (0.05, months_of(2025, {8: 1, 9: 2, 10: 3, 11: 3})),
    "old_peak": (0.05, months_of(2025, {5: 10, 6: 1, 7: 1, 8: 1, 9: 2, 10: 2, 11: 4})),
    "gappy": (0.05, months_of(2025, {1: 8, 3: 1, 6: 1, 11: 5})),
    "single": (None, months_of(2025, {10: 1, 11: 2})),
    "small_n": (0.05, {**months_of(2025, {8: 4, 9: 4, 10: 4}), (2025, 11): (10, 2)}),
    "no_prev": (0.0, months_of(2025, {8: 1, 9: 1, 11: 2})),
    "no_current": (0.05, months_of(2025, {8: 1, 9: 1, 10: 9})),
    "new": (0.05, months_of(2025, {11: 7})),
}

# Which models fire for each hospital of the fixture.
MODEL_FIRES = {
    "spike": set(range(1, 14)),
    "flat": set(),
    "tie": set(),
    "old_peak": {1, 3, 5, 7, 9, 11},
    "gappy": set(),
    "single": {1, 2, 3, 4, 9, 10, 11, 12, 13},
    "small_n": set(range(5, 13)),
    "no_prev": {1, 2, 3, 4, 9, 10, 11, 12},
    "no_current": set(),
    "new": set(),
}


def shift_months(spec, k: int):
    out = {}
    for h, months in spec.items():
        shifted = {}
        for (y, m), v in months.items():
            i = y * 12 + m - 1 + k
            shifted[(i // 12, i % 12 + 1)] = v
        out[h] = shifted
    return out


def expected_stays(spark, expected: dict[str, float | None]):
    """One old discharged stay per hospital carrying its expected death fraction."""
    rows = [stay(h, ts("2024-01-01T10:00"), ts("2024-01-02T10:00"), "Discharged", e) for h, e in expected.items()]
    return stays_df(spark, rows)

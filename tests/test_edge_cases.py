"""Edge cases and record-at-a-time models for the order-dependent operators.

All input rows are small cases built here. The models replay records one by one
as a keyed stream processor would; the Spark operators must agree with them on
hand-made cases and on generated ones.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.numbers import double_text
from keyflow.functions.text import split_drop_trailing
from keyflow.operators import alerts, lateness, routing, running, windows
from keyflow.sources.parsing import parse_lines

SCHEMA = "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE"
T0 = 1547718210


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


# --- rise alert ----------------------------------------------------------------


def rise_model(rows, interval=10):
    """Rows (seq, id, ts, temperature) -> set of (id, started_at, fired_at)."""
    out = set()
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key and r[3] is not None and not math.isnan(r[3])),
                      key=lambda r: (r[2], r[0]))
        last, pending = 4.9e-324, None
        for _, _, ts, t in mine:
            if pending and pending[1] <= ts:
                out.add((key, pending[0], pending[1]))
                pending = None
            if t > last and pending is None:
                pending = (ts, ts + interval)
            elif t < last:
                pending = None
            last = t
        if pending:
            out.add((key, pending[0], pending[1]))
    return out


RISE_CASES = {
    "a": [(0, 10), (4, 11), (8, 11), (12, 12), (15, 5)],
    "b": [(0, 20)],
    "c": [(0, -5), (3, -4)],
    "d": [(0, 20), (5, 19)],
    "e": [(0, 20), (10, 19)],
    "f": [(0, 1), (9, 2), (11, 3), (20, 4)],
}
RISE_EXPECTED = {("a", 0, 10), ("b", 0, 10), ("c", 3, 13), ("e", 0, 10), ("f", 0, 10), ("f", 11, 21)}


def test_rise_alert_cases(spark):
    rows, seq = [], 0
    for key, readings in RISE_CASES.items():
        for ts, t in readings:
            seq += 1
            rows.append((seq, key, ts, float(t)))
    got = {(r["id"], r["started_at"], r["fired_at"]) for r in alerts.rise_alerts(frame(spark, rows)).collect()}
    assert got == RISE_EXPECTED == rise_model(rows)


reading_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.sampled_from([1.0, 2.0, 3.0, 2.5, -1.0, 0.0])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reading_lists)
def test_rise_alerts_match_model(spark, items):
    rows = [(i + 1, k, ts, t) for i, (k, ts, t) in enumerate(items)]
    got = {(r["id"], r["started_at"], r["fired_at"]) for r in alerts.rise_alerts(frame(spark, rows)).collect()}
    assert got == rise_model(rows)


# --- late data ------------------------------------------------------------------


def lateness_model(rows, size=15, delay=2000, allowed=60000):
    """Record-at-a-time windows with lateness: firings (id, start, emit_no, min_seq) and the side output."""
    high, fired, contents, emits, firings, side = None, set(), {}, {}, [], []

    def fire(win):
        emits[win] = emits.get(win, 0) + 1
        best = min(contents[win], key=lambda r: (r[3], r[0]))
        firings.append((win[0], win[1], emits[win], best[0]))

    for seq, key, ts, t in sorted(rows):
        wm = None if high is None else high * 1000 - delay
        start = ts - ts % size
        last = (start + size) * 1000 - 1
        win = (key, start)
        usable = t is not None and not math.isnan(t)
        if wm is not None and wm >= last + allowed:
            side.append(seq)
        elif wm is not None and wm >= last:
            if usable:
                contents.setdefault(win, []).append((seq, key, ts, t))
                fire(win)
                fired.add(win)
        elif usable:
            contents.setdefault(win, []).append((seq, key, ts, t))
        high = ts if high is None else max(high, ts)
        wm_after = high * 1000 - delay
        for w in [w for w in contents if w not in fired and (w[1] + size) * 1000 - 1 <= wm_after]:
            fire(w)
            fired.add(w)
    for w in [w for w in contents if w not in fired]:
        fire(w)
    return sorted(firings), sorted(side)


def run_lateness(spark, rows):
    firings, side = lateness.min_window_with_late(frame(spark, rows))
    got = sorted((r["id"], int(r["window_start"].timestamp()), r["emit_no"], r["min_seq"]) for r in firings.collect())
    return got, sorted(r["seq"] for r in side.collect())


def test_late_data_case(spark):
    rel = [(1, 1, 20), (2, 16, 25), (3, 14, 18), (4, 17, 26), (5, 5, 10), (6, 6, 30), (7, 77, 22), (8, 7, 1)]
    rows = [(s, "k", T0 + ts, float(t)) for s, ts, t in rel]
    firings, side = run_lateness(spark, rows)
    assert side == [8]
    temps = {s: t for s, _, t in rel}
    emitted = [(start - T0, n, temps[m]) for _, start, n, m in firings]
    assert emitted == [(0, 1, 18), (0, 2, 10), (0, 3, 10), (15, 1, 25), (75, 1, 22)]
    assert (firings, side) == lateness_model(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 200), st.sampled_from([1.0, 5.0, 5.0, None])),
                min_size=1, max_size=30))
def test_lateness_matches_model(spark, items):
    rows = [(i + 1, k, T0 + ts, t) for i, (k, ts, t) in enumerate(items)]
    assert run_lateness(spark, rows) == lateness_model(rows)


# --- boundaries -------------------------------------------------------------------


def test_boundaries(spark):
    rows = frame(spark, [(1, "a", T0, 30.0), (2, "a", T0 + 1, 40.0), (3, "a", T0 + 2, -3.9), (4, "b", T0, float("nan"))])
    routes = {r["seq"]: r["route"] for r in routing.with_route(rows).collect()}
    assert routes == {1: "low", 2: "high", 3: "low", 4: "low"}
    jumps = {r["seq"] for r in alerts.jump_alerts(rows).collect()}
    assert jumps == {2, 3}
    sums = {r["int_sum"] for r in windows.tumbling_int_sum(rows.where("seq = 3"), 5).collect()}
    assert sums == {-3}
    tokens = spark.createDataFrame([(" a  b  ",), ("",), ("   ",)], "value STRING").select(
        split_drop_trailing(F.col("value"), " ").alias("t")).collect()
    assert [r["t"] for r in tokens] == [["", "a", "", "b"], [""], []]


def test_sessions_close_after_gap(spark):
    rows = frame(spark, [(1, "s", 0, 1.0), (2, "s", 60, 2.0), (3, "s", 121, 3.0)])
    got = sorted(r["cnt"] for r in windows.session_int_sum(rows, 60).collect())
    assert got == [1, 2]


def test_line_parsing(spark):
    # Made-up landed lines covering each failure reason.
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "s1,100,1.5"),
            ("f.csv", 2, "s1,100"),
            ("f.csv", 3, "s1,100,2.5,extra"),
            ("f.csv", 4, " \t "),
            ("f.csv", 5, ",100,1.0"),
            ("f.csv", 6, "s1,1e3,1.0"),
            ("f.csv", 7, "s1,100,NaN"),
            ("f.csv", 8, "s1, +100 ,-.5e1\r"),
            ("f.txt", 1, "s2 200 36,7"),
            ("f.txt", 2, "s2 200 3.25"),
        ],
        "file_name STRING, line_no BIGINT, value STRING",
    )
    got = {(r["file_name"], r["line_no"]): (r["reason"], r["ts"], r["temperature"]) for r in parse_lines(lines).collect()}
    assert got[("f.csv", 1)] == (None, 100, 1.5)
    assert got[("f.csv", 2)][0] == "too_few_fields"
    assert got[("f.csv", 3)] == (None, 100, 2.5)
    assert got[("f.csv", 4)][0] == "blank"
    assert got[("f.csv", 5)][0] == "empty_id"
    assert got[("f.csv", 6)][0] == "bad_timestamp"
    assert got[("f.csv", 7)][0] == "bad_temperature"
    assert got[("f.csv", 8)] == (None, 100, -5.0)
    assert got[("f.txt", 1)][0] == "bad_temperature"
    assert got[("f.txt", 2)] == (None, 200, 3.25)


def test_number_text():
    cases = {1.0: "1.0", 1e7: "1.0E7", 1e-4: "1.0E-4", 0.001: "0.001", 9999999.0: "9999999.0",
             123456789.0: "1.23456789E8", -3.9: "-3.9", 0.1 + 0.2: "0.30000000000000004", float("nan"): "NaN"}
    for value, text in cases.items():
        assert double_text(value) == text


def test_means_round_halves_away_from_zero(spark):
    rows = spark.createDataFrame([(1, "a", 1.005), (2, "b", -2.675), (3, "c", float("nan"))], "seq BIGINT, id STRING, temperature DOUBLE")
    got = {r["id"]: r["avg_temp_2dp"] for r in running.sliding_count_avg(rows).collect()}
    assert got["a"] == 1.01 and got["b"] == -2.68 and got["c"] != got["c"]

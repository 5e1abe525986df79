"""Streams with a watermark per record equal plain models for any batch cuts and restarts."""

import math
import random
from datetime import datetime, timezone

import pytest

from keyflow.plans.event_time_streams import line_min_windows

SIZE, DELAY, LATENESS, GAP = 15_000, 2_000, 60_000, 60


@pytest.fixture(scope="module")
def readings():
    """Readings made up for the test: disorder, long pauses, ties, missing temperatures and a busy sensor."""
    rng = random.Random(5)
    rows, now = [], 1_000
    for seq in range(260):
        now += rng.choice([0, 0, 1, 2, 5, 40]) + (200 if seq % 70 == 69 else 0)
        ts = now - rng.choice([0, 0, 0, 1, 3, 20, 70, 150])
        temperature = rng.choice([None, math.nan, *[float(t) for t in range(-3, 12)]])
        rows.append((seq * 2, rng.choice(["hot", "hot", "b", "c"]), ts, temperature))
    return rows


def usable(t):
    return t is not None and not math.isnan(t)


def at(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None)


def model_windows(rows):
    windows, fired, late, mark = {}, [], [], None

    def fire(key):
        state = windows[key]
        state["n"] += 1
        t, seq, ts = min(state["rows"])
        fired.append((key[0], at(key[1] / 1000), state["n"], seq, ts, t))

    for seq, id_, ts, t in rows:
        start = ts * 1000 - ts * 1000 % SIZE
        last = start + SIZE - 1
        if mark is not None and mark >= last + LATENESS:
            late.append(seq)
        elif usable(t):
            windows.setdefault((id_, start), {"rows": [], "n": 0})["rows"].append((t, seq, ts))
            if mark is not None and mark >= last:
                fire((id_, start))
        mark = max(mark if mark is not None else -math.inf, ts * 1000 - DELAY)
        for key, state in windows.items():
            if not state["n"] and key[1] + SIZE - 1 <= mark:
                fire(key)
    for key, state in windows.items():
        if not state["n"]:
            fire(key)
    return sorted(fired), sorted(late)


def model_sessions(rows):
    open_, done, late, mark = [], [], [], -math.inf
    for seq, id_, ts, t in rows:
        near = [s for s in open_ if s[0] == id_ and s[1] - GAP <= ts <= s[2] + GAP]
        if near or (ts + GAP) * 1000 > mark:
            all_ = [*near, [id_, ts, ts, 1, [int(t)] if usable(t) else []]]
            merged = [id_, min(s[1] for s in all_), max(s[2] for s in all_), sum(s[3] for s in all_), sum((s[4] for s in all_), [])]
            open_ = [s for s in open_ if s not in near] + [merged]
        else:
            late.append(seq)
        mark = max(mark, ts * 1000 - DELAY)
        done += [s for s in open_ if (s[2] + GAP) * 1000 <= mark]
        open_ = [s for s in open_ if (s[2] + GAP) * 1000 > mark]
    found = [(i, at(a), at(b + GAP), n, sum(v) if v else None) for i, a, b, n, v in done + open_]
    return sorted(found, key=lambda s: s[:3]), sorted(late)


def model_trends(rows):
    seen, out = {}, []
    for seq, id_, ts, t in rows:
        if usable(t):
            past = seen.setdefault(id_, [])
            past.append((t, -seq, ts))
            best, recent = max(past), [p[0] for p in past[-4:]]
            out.append((seq, id_, ts, t, len(past), -best[1], best[2], best[0], sum(recent) / len(recent)))
    return out


def test_windows_over_landed_lines(spark, readings, tmp_path):
    """Lines with blanks between fields; one does not parse."""
    lines = [(f"f{n // 50}.txt", n % 50, f"{i} {ts} {'nan' if t is None or math.isnan(t) else t}", at(n // 50)) for n, (_, i, ts, t) in enumerate(readings)]
    numbers = [(n, i, ts, t) for n, (_, i, ts, t) in enumerate(readings) if usable(t)]
    folder = str(tmp_path / "lines")
    table = spark.createDataFrame([*lines, ("f9.txt", 1, "no reading", at(99))], "file_name STRING, line_no BIGINT, value STRING, arrived_at TIMESTAMP")
    table.write.parquet(folder)
    stream = spark.readStream.schema(table.schema).parquet(folder)
    found = line_min_windows(spark, [stream], str(tmp_path / "out"))["main"].collect()
    got = sorted((r["id"], r["window_start"], r["emit_no"], int(r["min_file_name"][1:-4]) * 50 + r["min_line_no"], r["min_ts"], r["min_temperature"]) for r in found)
    assert got == model_windows(numbers)[0]

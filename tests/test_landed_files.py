"""Landed files that are cut into blocks; all lines are made up for the test."""

import os
import random

import pytest

from keyflow.plans import landed_streams
from keyflow.plans.event_time_streams import line_min_windows
from keyflow.session import prepare
from keyflow.sources.landed import landed_rows, numbered_lines


@pytest.fixture
def small_blocks(spark):
    """Cut files every 100 bytes, which is less than some lines."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "100")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def land(folder, name, lines, stamp, end="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + end)
    os.utime(path, (stamp, stamp))


def test_lines_of_split_files_keep_their_numbers(spark, small_blocks, tmp_path):
    rng = random.Random(3)
    folder = str(tmp_path / "in")
    # The last file to come by name is the first by time; empty lines, carriage returns and very long lines count.
    files = {
        name: ["".join(rng.choices("ab é\r", k=rng.choice([0, 0, 3, 20, 350]))) for _ in range(60)] + ["x"]
        for name in ("b/one.txt", "two.txt", "z.txt")
    }
    for (name, lines), stamp in zip(files.items(), (1_790_000_100, 1_790_000_200, 1_790_000_000)):
        land(folder, name, lines, stamp, end="" if name == "two.txt" else "\n")
    land(folder, "empty.txt", [], 1_790_000_300, end="")
    rows = landed_rows(spark, folder, streaming=False)
    assert rows.select("file_name", "block").distinct().count() > 30
    got = [(r["file_name"], r["line_no"], r["value"]) for r in numbered_lines(rows).orderBy("position").collect()]
    assert got == [(name, n, line) for name in ("z.txt", "b/one.txt", "two.txt") for n, line in enumerate(files[name], 1)]


def test_alerts_and_counts_over_split_files(spark, small_blocks, tmp_path):
    """The second wave brings a file that is older than all of the first; it still comes after them."""
    rng = random.Random(4)
    folder = str(tmp_path / "in")
    waves = [[("b.txt", 1_790_000_000), ("a.txt", 1_790_000_100)], [("old.txt", 1_780_000_000), ("new.txt", 1_790_000_200)]]
    last, seen, alerts, counts = {}, {}, [], []
    for wave in waves:
        for name, stamp in wave:
            lines = [f"{rng.choice('sst')} {1_790_000_000 + n} {rng.randrange(40)}.5" for n in range(50)] + ["no reading", ""]
            land(folder, name, lines, stamp)
            for line_no, line in enumerate(lines, 1):
                for pos, word in enumerate(line.split(" "), 1):
                    seen[word] = seen.get(word, 0) + 1
                    counts.append((name, line_no, pos, word, seen[word]))
                if line_no <= 50:
                    id_, _, t = line.split(" ")
                    if id_ in last and abs(float(t) - last[id_]) >= 10:
                        alerts.append((name, line_no, id_, last[id_], float(t)))
                    last[id_] = float(t)
        found = landed_streams.run_line_jump_alerts(spark, folder, str(tmp_path / "alerts"))
        counted = landed_streams.run_word_count(spark, folder, str(tmp_path / "counts"))
        assert sorted(tuple(r) for r in found.collect()) == sorted(alerts)
        assert sorted(tuple(r) for r in counted.collect()) == sorted(counts)


def test_ingest_and_windows_read_landed_files(spark, small_blocks, tmp_path):
    folder = str(tmp_path / "in")
    land(folder, "day.csv", [f"s,{1_790_000_000 + n},{30 - n}" for n in range(30)] + ["broken"], 1_790_000_000)
    tables = landed_streams.run_ingest(spark, folder, str(tmp_path / "ingest"))
    got = landed_streams.ingested_readings(spark, tables).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("day.csv", n + 1, "s", 1_790_000_000 + n, 30.0 - n) for n in range(30)]
    assert [tuple(r)[:3] for r in landed_streams.quarantined_lines(spark, tables).collect()] == [("day.csv", 31, "broken")]
    prepare(spark)
    windows = line_min_windows(spark, [landed_rows(spark, folder)], str(tmp_path / "windows"))["main"]
    coldest = {}
    for n in range(30):
        coldest[(1_790_000_000 + n) // 15] = n + 1
    assert sorted(r["min_line_no"] for r in windows.collect()) == sorted(coldest.values())

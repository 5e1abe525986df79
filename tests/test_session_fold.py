"""Sessions folded over sorted events; all rows are made up for the test."""

import pandas as pd

from keyflow.streaming.event_time import merge_sessions


def test_sessions_of_many_sensors_are_folded_in_one_pass():
    """A sensor's session goes on over a cut between two frames; its late event is told apart."""
    columns = ["id", "seq", "first_ts", "last_ts", "_wm", "cnt", "n_valid", "total"]
    first = pd.DataFrame([("a", 1, 0, 0, -9, 1, 1, 5), ("b", 2, 500, 500, -9, 1, 1, 1)], columns=columns)
    second = pd.DataFrame([("b", 3, 530, 530, 498_000, 1, 0, 0), ("b", 4, 10, 10, 528_000, 1, 1, 7)], columns=columns)
    found = pd.concat(merge_sessions(60, iter([first, second]))).astype(object)
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in found.itertuples(index=False)]
    assert sorted(rows, key=str) == sorted(
        [("a", None, 0, 0, 1, 1, 5), ("b", None, 500, 530, 2, 1, 1), ("b", 4, 0, 0, 0, 0, 0)], key=str
    )

"""keyflow: keyed sensor-stream analytics on Spark.

Operators over readings ``(seq, id, ts, temperature)`` for batch tables and
Structured Streaming: parsing and routing, running aggregates and changelogs,
time, session and count windows, late-data handling, stateful alerts, SQL with
user-defined functions, and sinks for files, topics, databases, key-value
stores and search indexes.
"""

__version__ = "0.1.0"

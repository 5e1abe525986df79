"""Session helpers: a UTC session for tests and scripts, and per-run work folders.

Jobs that write tables, checkpoints or sink output keep them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be a shared file system on a
real cluster. Only a local-mode session without that setting falls back to a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keyflow") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: event times are UTC, and Python code of this
    package reaches every Python process Spark starts.

    Functions and classes of the package are serialized by value, so executors
    and the driver-side runners of streaming sources and stateful processors do
    not need the package installed.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package()


def ship_package() -> None:
    """Serialize this package's functions and classes by value when Spark pickles them."""
    import keyflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(keyflow)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a private temporary folder; a cluster
    session without one is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="keyflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/keyflow/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


#: Folders of the tables stored so far by the innermost :func:`scratch_tables` that is open.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back: it is computed
    once, and a lost executor costs no recomputation."""
    folder = new_work_dir(table.sparkSession, name)
    if _made.get() is not None:
        _made.get().append(folder)
    table.write.parquet(f"{folder}/table")
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/table")


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Remove the tables that :func:`stored` makes inside this block when it ends."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for folder in made:
            remove_made(folder)


def distilled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``build`` returns, then remove all tables stored while it was built.

    For results much smaller than what leads to them. Other tables made by ``build`` must not
    be used afterwards.
    """
    outer = _made.get()
    with scratch_tables():
        table = build()
        inner = _made.set(outer)
        result = stored(table, name)
        _made.reset(inner)
    return result


def remove_made(folder: str) -> None:
    """Remove a working folder that the caller has made in this run, wherever it lies."""
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

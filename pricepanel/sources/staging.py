"""Stage intermediate results in the cluster's shared checkpoint folder.

A staged result is a Parquet table: it survives executor loss, truncates the lineage, supports
column pruning, and has a known size, which Spark uses to decide whether to broadcast it.
"""

import atexit
import logging
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, collect_set

from pricepanel.session import get_shuffle_partitions
from pricepanel.sources.folders import Folder, ScratchFolder

NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_OBSERVATION_WAIT_SECONDS = 10

_log = logging.getLogger(__name__)
_current_scratch_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one.

    It then gets a temporary folder, which lasts until the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="pricepanel-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique output path under the shared folder."""
    if output:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def stage_result(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet under ``name`` and read it back for reuse."""
    return _write_and_read_back(df, _new_staging_path(df.sparkSession, name))


def stage_with_distinct_values(
    df: DataFrame, name: str, value: Column, read_session: SparkSession | None = None
) -> tuple[DataFrame, list]:
    """Stage ``df`` under ``name``; see ``write_with_distinct_values`` for the return value."""
    return write_with_distinct_values(
        df, _new_staging_path(df.sparkSession, name), value, read_session
    )


def write_with_distinct_values(
    df: DataFrame, path: str, value: Column, read_session: SparkSession | None = None
) -> tuple[DataFrame, list]:
    """Write ``df`` and return it with the distinct values of ``value``, ascending with null first.

    The values are collected as observed metrics during the write to avoid an extra Spark job, so
    ``value`` must have low cardinality at any data size (e.g. months). Task retries do not affect
    them. The data is read back in ``read_session``, which defaults to the session of ``df``.
    """
    observation = Observation()
    agg_exprs = collect_set(value).alias("values"), bool_or(value.isNull()).alias(
        "any_null"
    )
    written = _write_and_read_back(
        df.observe(observation, *agg_exprs), path, read_session
    )
    metrics = (
        observation.get if _arrives(observation) else written.agg(*agg_exprs).first()
    )
    return written, [None] * bool(metrics["any_null"]) + sorted(metrics["values"])


def stage_bucketed(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Stage ``df`` bucketed by ``keys``, with one file per shuffle partition.

    Spark keeps bucketing metadata only in the catalog, so the table is registered temporarily.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(df)
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table, "parquet", path=Folder(spark, _new_staging_path(spark, name)).uri
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def stage_with_cleanup(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate results it staged."""
    path = _new_staging_path(spark, name)
    with temporary_staging(spark):
        return _write_and_read_back(compute(), path)


class Stages:
    """Staged results registered as temporary views in this session until they are released.

    When used as a context manager, releases all stages on exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[str, ScratchFolder] = {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` as the temporary view ``name`` and return the staged DataFrame."""
        if name in self._folders:
            raise ValueError(f"stage {name} has not been released")
        self._folders[name] = ScratchFolder(self.spark, get_shared_folder(self.spark))
        staged = _write_and_read_back(df, f"{self._folders[name].path}/{name}")
        staged.createOrReplaceTempView(name)
        return staged

    def release(self, name: str) -> None:
        """Delete a stage's files and drop its temporary view."""
        self._folders.pop(name).discard()
        self.spark.catalog.dropTempView(name)

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *_) -> None:
        for name in list(self._folders):
            self.release(name)


class IterationState:
    """Checkpoints the state of an iterative computation, retaining only the latest state."""

    def __init__(self, name: str):
        self._name = name
        self._folder: ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` as the next state and delete the previous one, which becomes unreadable."""
        folder = ScratchFolder(df.sparkSession, _get_staging_folder(df.sparkSession))
        staged = _write_and_read_back(df, f"{folder.path}/{self._name}")
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return staged


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Delete results staged inside the block on exit. Use for work that ends in a write."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    token = _current_scratch_folder.set(scratch)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        scratch.discard()


def _arrives(observation: Observation) -> bool:
    """Wait for observed metrics; return False on timeout, as a full listener queue drops events."""
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return future.isCompleted()


def _get_staging_folder(spark: SparkSession) -> str:
    scratch = _current_scratch_folder.get()
    return scratch.path if scratch else get_shared_folder(spark)


def _new_staging_path(spark: SparkSession, name: str) -> str:
    return f"{_get_staging_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _write_and_read_back(
    df: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    start_time = time.monotonic()
    df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
    _log.info("staged %s in %.1f s", path, time.monotonic() - start_time)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)

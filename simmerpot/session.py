"""SparkSession setup and configuration helpers. Every job also accepts a caller's own session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let jobs and streams reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_MODE_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    # Small input splits keep all cores busy throughout a stage, even on files of a few megabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    # The default manager spawns a process for each rename on the local file system.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2000000"}


def build_session(
    app_name: str = "simmerpot",
    *,
    local_cores: int | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, local if `local_cores` is set or else on the launcher's master."""
    settings = dict(_DEFAULTS)
    if local_cores is not None:
        settings |= _LOCAL_MODE_CONFIG
        settings["spark.master"] = f"local[{local_cores}]"
        settings["spark.sql.shuffle.partitions"] = str(local_cores)
    settings |= config or {}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to 2 MB for actions inside the `with` block.

    By default, a batch of long strings takes tens of megabytes. It is held off-heap, twice by the
    JVM and once by the Python worker, and both retain much of that memory after the task ends.
    """
    return session_settings(spark, _SMALL_ARROW_BATCHES)


def keep_arrow_batches_small(spark: SparkSession) -> None:
    """Apply `small_arrow_batches` for the rest of the session, for lazily evaluated results."""
    for key, value in _SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

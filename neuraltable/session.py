"""SparkSession setup for the CLI, and a scoped override of the Arrow batch size."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2**20

_SESSION_REF_COUNTS: Counter[SparkSession] = Counter()
_REF_COUNTS_LOCK = Lock()


def build_session(master: str | None = None, **config: str) -> SparkSession:
    """Get or create a SparkSession, applying ``config`` on top of the cluster's settings."""
    builder = (
        SparkSession.builder.appName("neuraltable")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every column expression slows down wide plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=config)
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``SMALL_BATCH_BYTES``.

    The JVM and Python each hold several off-heap copies of a batch, and Python blocks until the
    batch is complete. A batch size already set on the session is not overridden. The context
    manager is reentrant and thread-safe.
    """
    with _REF_COUNTS_LOCK:
        if (
            acquired := spark in _SESSION_REF_COUNTS
            or spark.conf.get(BATCH_BYTES_SETTING, None) is None
        ):
            spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            _SESSION_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        if acquired:
            with _REF_COUNTS_LOCK:
                _SESSION_REF_COUNTS[spark] -= 1
                if not _SESSION_REF_COUNTS[spark]:
                    del _SESSION_REF_COUNTS[spark]
                    spark.conf.unset(BATCH_BYTES_SETTING)

"""Spark session configuration and execution helpers shared by all jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SMALL_SCAN_BYTES = 1024**3

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch or model iteration generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The library adds no JARs, and per-session class loaders slow down all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class TuningSetting:
    """An integer Spark config setting that tunes execution without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: users with at most this many rows are never split across tasks.
HEAVY_USER_ROWS = TuningSetting("spark.touchledger.heavyUserRows", 50_000)
# Target number of rows sorted per task when user histories are replicated, including the copies.
REPEATED_ROWS = TuningSetting("spark.touchledger.repeatedRows", 500_000)
# Maximum measured size at which the lookup side of a join is broadcast.
BROADCAST_BYTES = TuningSetting("spark.touchledger.broadcastBytes", 64 * 1024 * 1024)
# Number of a user's conversions, and of their touchpoints, paired within a single tile.
TILE_SIZE = TuningSetting("spark.touchledger.tileSize", 256)
# Micro-batch size for processing a backlog, which limits the work lost if a stream is interrupted.
STREAM_BATCH_BYTES = TuningSetting("spark.touchledger.streamBatchBytes", 256 * 1024**3)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _get_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="touchledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan that has fewer files than cores.

    Text compresses well but is expensive to parse, so even small inputs benefit from parallelism.
    Large files are not shuffled because Spark already splits them.
    """
    # Keep the file names in the JVM: ``df.inputFiles()`` would make one Py4J call per file.
    sc = df.sparkSession.sparkContext
    files = df._jdf.inputFiles()
    if len(files) >= sc.defaultParallelism:
        return df
    jvm = sc._jvm
    hadoop_conf = sc._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)) for uri in files]
    num_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return df.repartition(unique_key) if num_bytes < _SMALL_SCAN_BYTES else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def create_small_df(spark: SparkSession, schema: str, **columns) -> DataFrame:
    """Create a DataFrame from small local columns (e.g. model weights) without a Python worker."""
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]

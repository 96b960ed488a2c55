"""Session settings the library relies on, and its shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from fieldpulse.sinks.folders import folder_bytes


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Naive timestamps in the landed files are UTC, and hour and date truncation
    of local wall times must not pass through another zone's DST rules.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Bytes of files that one task reads. Parquet packs readings so tightly that
#: Spark's usual 128 MB hold over ten million, which a task then sorts at once.
READ_BYTES = 16 << 20
#: Bytes of shuffled rows that one task reads. They are compressed too: Spark's
#: usual 64 MB can hold more than five million distinct hours of sensors.
FETCH_BYTES = 16 << 20


def use_small_reads(spark: SparkSession) -> SparkSession:
    """Let no task read more than ``READ_BYTES`` of files, nor get more than about
    ``FETCH_BYTES`` from small partitions of a shuffle put together; smaller settings stay."""
    conf = spark._jsparkSession.sessionState().conf()
    if conf.filesMaxPartitionBytes() > READ_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)
    if conf.getConf(spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()) > FETCH_BYTES:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", FETCH_BYTES)
    return spark


#: Bytes of files for each partition of a shuffle, some 400,000 readings.
SHUFFLE_BYTES = 4 << 20


def use_small_shuffles(spark: SparkSession, path: str) -> SparkSession:
    """Let shuffles start with more partitions the larger the table at ``path`` is.

    With a fixed number, each task sorts more rows as tables grow. Adaptive
    execution puts small partitions together again; a larger setting stays.
    """
    wanted = folder_bytes(spark, path) // SHUFFLE_BYTES
    if wanted > spark._jsparkSession.sessionState().conf().numShufflePartitions():
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", wanted)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when the session names none, as in a local test, a fresh temporary
    folder is taken.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="fieldpulse-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fieldpulse-{purpose}-{uuid.uuid4().hex[:12]}"

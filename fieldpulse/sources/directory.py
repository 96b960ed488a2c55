"""Catalogue a directory of landed Parquet files as a landing area.

The listing comes from Spark's binary-file source without reading contents;
names that the ledger holds are skipped before any file is opened. Footers of
the others are read once, on the executors (pyarrow, one file per row, inside
``mapInPandas``). Rows are then scanned once per distinct schema, with column
names resolved case-insensitively, numbers cast to double and native
timestamps rendered as text, and tagged with the file's base name and each
row's position in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.config import LANDING_SCHEMA, RAW_SCHEMA
from fieldpulse.session import checkpoint_dir
from fieldpulse.sources.landing import LandingArea

# The gateway id is part of a landed file's name: <day>_<gateway>.parquet.
GATEWAY_PATTERN = r"_(gw[0-9]+)"

_FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField(
            "columns",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])),
        ),
    ]
)


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        counts, columns = [], []
        for path in batch["path"]:
            try:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                    schema = meta.schema.to_arrow_schema()
                counts.append(meta.num_rows)
                columns.append([{"name": f.name, "type": str(f.type)} for f in schema])
            except Exception:
                counts.append(None)
                columns.append(None)
        yield pd.DataFrame({"path": batch["path"], "row_count": counts, "columns": columns})


def list_landing_directory(spark: SparkSession, raw_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Every file in ``raw_dir`` (not recursive) whose name is not in
    ``ledger``, with its footer, as a landing listing plus the ``path`` column."""
    name = F.element_at(F.split("path", "/"), -1)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(raw_dir)
        .select("path", name.alias("file_name"), "modificationTime", "length")
    )
    if ledger is not None:
        listing = listing.join(ledger.select("file_name"), "file_name", "left_anti")
    footers = listing.select("path").mapInPandas(_read_footers, _FOOTER_SCHEMA)
    return listing.join(footers, "path").select(
        "path",
        "file_name",
        F.regexp_extract("file_name", GATEWAY_PATTERN, 1).alias("gateway_id"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("size_bytes"),
        "row_count",
        "columns",
    )


def _conform(df: DataFrame) -> DataFrame:
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in RAW_SCHEMA.fields[:5]:
        src = lower.get(f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{src}`")
        dtype = df.schema[src].dataType
        if f.name == "timestamp" and isinstance(dtype, T.LongType):
            c = F.timestamp_micros(F.floor(c / 1000)).cast("string")
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(
        *cols,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("file_row"),
    )


def catalog_directory(spark: SparkSession, raw_dir: str, ledger: DataFrame | None = None) -> LandingArea:
    """The landing area of a directory of landed Parquet files, without those
    that ``ledger`` names: these are neither opened nor scanned.

    Nanosecond timestamps cannot be read as Spark timestamps, so the session
    reads them as longs (``spark.sql.legacy.parquet.nanosAsLong``) and they
    are rendered as UTC text.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    checkpoint_dir(spark)
    files = list_landing_directory(spark, raw_dir, ledger).checkpoint()
    listed = files.where(F.col("file_name").endswith(".parquet") & F.col("columns").isNotNull())
    signature = F.to_json(F.transform("columns", lambda c: F.concat(F.lower(c["name"]), F.lit(":"), c["type"])))
    # A scan needs the paths it reads on the driver; those of new files are all it gets.
    by_schema: dict[str, list[str]] = {}
    for path, sig in listed.select("path", signature).toLocalIterator():
        by_schema.setdefault(sig, []).append(path)
    rows = spark.createDataFrame([], RAW_SCHEMA)
    for paths in by_schema.values():
        scanned = spark.read.option("ignoreCorruptFiles", "true").parquet(*paths)
        rows = rows.unionByName(_conform(scanned))
    return LandingArea(files.select(*LANDING_SCHEMA.fieldNames()), rows)

"""The daily rollup maintained across runs.

Each run stages its accepted rows under its batch id, then recomputes only
the series-days its rows can change:

* days holding a row of a reading key the run touches, under the old or the
  new surviving copy (a late copy can win over an earlier one, or remove a
  key whose first copy has no value);
* days holding a row whose clipped value moves because the per-type moments,
  which cover all rows stored so far, moved;
* for every such day, the next observed days of the series, whose rolling
  means include it.

The rollup is written as a snapshot per run (the previous snapshot with the
rebuilt rows replaced), and the run's files enter the ledger last; readers
take the newest committed snapshot, so a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.config import RAW_SCHEMA, READING_KEY, ROLLING_DAYS, SERIES, SIGMA
from fieldpulse.operators.cleaning import dedup_keep_first, drop_incomplete
from fieldpulse.operators.enrich import attach_per_type, calibrate, local_time_fields, type_moments
from fieldpulse.operators.timeseries import with_rolling
from fieldpulse.plans.batch import new_run_id
from fieldpulse.session import checkpoint_dir, use_utc
from fieldpulse.sources.landing import LandingArea, accepted_rows, file_audit
from fieldpulse.sources.ledger import commit_files, read_ledger

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("daily_avg", T.DoubleType()),
        T.StructField("rolling_7d", T.DoubleType()),
    ]
)
BOUNDS_SCHEMA = T.StructType(
    [T.StructField("reading_type", T.StringType()), T.StructField("_lo", T.DoubleType()),
     T.StructField("_hi", T.DoubleType())]
)
DAY = [*SERIES, "date"]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        d = spark.read.schema(schema).parquet(path)
        d.schema
        return d
    except AnalysisException:
        return None


def _bounds(cleaned: DataFrame, sigma: float) -> DataFrame:
    m = type_moments(cleaned)
    flat = F.col("_sd").isNull() | F.isnan("_sd") | (F.col("_sd") == 0)
    return m.select(
        "reading_type",
        F.when(flat, F.lit(None)).otherwise(F.col("_mean") - F.lit(sigma) * F.col("_sd")).cast("double").alias("_lo"),
        F.when(flat, F.lit(None)).otherwise(F.col("_mean") + F.lit(sigma) * F.col("_sd")).cast("double").alias("_hi"),
    )


def _clip(v, lo, hi):
    return F.when(lo.isNull(), v).otherwise(F.least(F.greatest(v, lo), hi))


def _days(rows: DataFrame) -> DataFrame:
    return local_time_fields(rows, keep_instant=False).where(F.col("date").isNotNull()).select(*DAY).distinct()


def rollup_run(
    spark: SparkSession,
    new_rows: DataFrame,
    accepted_names: DataFrame,
    root: str,
    run_id: int,
    sigma: float = SIGMA,
    rolling_days: int = ROLLING_DAYS,
) -> DataFrame:
    """One run: stage ``new_rows``, rebuild the affected days, write the
    snapshot, commit ``accepted_names``. Returns the new snapshot."""
    use_utc(spark)
    checkpoint_dir(spark)
    ledger = read_ledger(spark, f"{root}/ledger")
    committed = [r.run_id for r in ledger.select("run_id").distinct().collect()]
    new_rows.select(*RAW_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/staged/batch_id={run_id}")
    staged_schema = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    staged = spark.read.schema(staged_schema).parquet(f"{root}/staged")
    before = staged.where(F.col("batch_id").isin(committed)).drop("batch_id")
    now = staged.where(F.col("batch_id").isin([*committed, run_id])).drop("batch_id")
    this = staged.where(F.col("batch_id") == run_id).drop("batch_id")

    cleaned_now = calibrate(drop_incomplete(dedup_keep_first(now))).checkpoint(eager=True)
    bounds_now = _bounds(cleaned_now, sigma).checkpoint(eager=True)
    prev = max(committed) if committed else None
    bounds_old = _read(spark, f"{root}/bounds/run_id={prev}", BOUNDS_SCHEMA) if prev else None

    # Days of keys this run touches, under the old and the new survivor.
    keys = this.select(*READING_KEY).distinct()
    touched = [_days(drop_incomplete(dedup_keep_first(now.join(keys, list(READING_KEY), "left_semi"))))]
    if committed:
        touched.append(_days(drop_incomplete(dedup_keep_first(before.join(keys, list(READING_KEY), "left_semi")))))
    # Days with a row whose clipped value differs under the new bounds.
    if bounds_old is not None:
        both = bounds_now.join(bounds_old.withColumnRenamed("_lo", "_olo").withColumnRenamed("_hi", "_ohi"),
                               "reading_type", "full")
        moved = attach_per_type(cleaned_now, both)
        v = F.col("value_calibrated")
        differs = ~_clip(v, F.col("_lo"), F.col("_hi")).eqNullSafe(_clip(v, F.col("_olo"), F.col("_ohi")))
        touched.append(_days(moved.where(differs).select(*RAW_SCHEMA.fieldNames())))
    affected = touched[0]
    for t in touched[1:]:
        affected = affected.unionByName(t)
    affected = affected.distinct().checkpoint(eager=True)

    # Rebuild the affected days from all stored rows.
    series = affected.select(*SERIES).distinct()
    rows = attach_per_type(cleaned_now.join(series, list(SERIES), "left_semi"), bounds_now)
    rows = local_time_fields(rows, keep_instant=False).join(affected, DAY, "left_semi")
    rebuilt = rows.groupBy(*DAY).agg(
        F.avg(_clip(F.col("value_calibrated"), F.col("_lo"), F.col("_hi"))).alias("daily_avg")
    )
    old = _read(spark, f"{root}/rollup/run_id={prev}", ROLLUP_SCHEMA) if prev else None
    old_daily = (old if old is not None else spark.createDataFrame([], ROLLUP_SCHEMA)).select(*DAY, "daily_avg")
    daily = old_daily.join(affected, DAY, "left_anti").unionByName(rebuilt)
    timeline = daily.join(series, list(SERIES), "left_semi").join(
        affected.withColumn("_aff", F.lit(True)), DAY, "full"
    )
    w = Window.partitionBy(*SERIES).orderBy("date")
    timeline = timeline.withColumn(
        "_redo", F.max(F.coalesce("_aff", F.lit(False))).over(w.rowsBetween(-rolling_days, 0))
    ).where(F.col("daily_avg").isNotNull())
    rolled = with_rolling(timeline.select(*DAY, "daily_avg", "_redo"), rolling_days)
    redo = rolled.where(F.col("_redo")).select(*ROLLUP_SCHEMA.fieldNames())
    keep = (old if old is not None else spark.createDataFrame([], ROLLUP_SCHEMA)).join(
        redo.select(*DAY), DAY, "left_anti"
    ).join(affected, DAY, "left_anti")
    snapshot = keep.unionByName(redo)
    snapshot.write.mode("overwrite").parquet(f"{root}/rollup/run_id={run_id}")
    bounds_now.write.mode("overwrite").parquet(f"{root}/bounds/run_id={run_id}")
    commit_files(f"{root}/ledger", accepted_names, run_id)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(f"{root}/rollup/run_id={run_id}")


def rollup_in_runs(
    spark: SparkSession,
    area: LandingArea,
    base_ledger: DataFrame | None,
    root: str,
    run_of,
) -> DataFrame:
    """Process the accepted new files in runs, in order of ``run_of`` (a
    column over the ingest audit, e.g. the landing week), and return the
    final rollup."""
    audit = file_audit(area, base_ledger).where(F.col("accepted")).withColumn("_run", run_of).checkpoint(eager=True)
    runs = [r._run for r in audit.select("_run").distinct().orderBy("_run").collect()]
    snapshot = spark.createDataFrame([], ROLLUP_SCHEMA)
    for group in runs:
        files = audit.where(F.col("_run") == F.lit(group))
        rows = accepted_rows(area, files)
        snapshot = rollup_run(spark, rows, files.select("file_name"), root, new_run_id())
    return snapshot

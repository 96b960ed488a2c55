"""Settings that follow the size of the input."""

from fieldpulse import session

INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffles_start_with_more_partitions_for_larger_tables(spark, scratch, monkeypatch):
    spark.range(100_000).write.parquet(f"{scratch}/rows")
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 10_000)
    try:
        session.use_small_shuffles(spark, f"{scratch}/rows")
        found = int(spark.conf.get(INITIAL))
        assert found > 30
        session.use_small_shuffles(spark, f"{scratch}/missing")
        assert int(spark.conf.get(INITIAL)) == found
    finally:
        spark.conf.unset(INITIAL)


def test_tasks_get_few_shuffled_bytes(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "64MB")
        session.use_small_reads(spark)
        assert int(spark.conf.get(name).rstrip("b")) == session.FETCH_BYTES < 64 << 20
        spark.conf.set(name, "1MB")
        session.use_small_reads(spark)
        assert spark.conf.get(name) == "1MB"
    finally:
        spark.conf.set(name, before)

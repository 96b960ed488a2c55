"""The incremental rollup equals one batch computation, whatever the runs."""

from pyspark.sql import functions as F

from fieldpulse.plans import over_tables
from fieldpulse.plans.reference_sql import INCREMENTAL_DAILY_ROLLUP_SQL
from fieldpulse.plans.rollup import rollup_in_runs
from oracle import compare


def test_daily_runs_match_one_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    day = F.to_date("landed_at")
    out = rollup_in_runs(spark, over_tables.area(spark, folder), over_tables.ledger(spark, folder), scratch, day)
    assert not compare(out, folder, INCREMENTAL_DAILY_ROLLUP_SQL)


def test_runs_in_reverse_name_order_match_one_batch(spark, data_dir, scratch):
    """Later runs bring files that sort before published ones."""
    folder = f"{data_dir}/sf0.001"
    order = F.substring("file_name", 9, 2).cast("int") * -1
    out = rollup_in_runs(spark, over_tables.area(spark, folder), over_tables.ledger(spark, folder), scratch, order)
    assert not compare(out, folder, INCREMENTAL_DAILY_ROLLUP_SQL)

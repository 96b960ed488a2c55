"""Every table job agrees with its independently written DuckDB SQL."""

import pytest

from fieldpulse.plans import over_tables
from fieldpulse.plans.reference_sql import BY_JOB
from oracle import compare

# Publishing jobs write stores and ledgers; they are checked on the smallest
# sample only.
PUBLISHING = {"batch_run", "write_partitioned_store", "write_by_date_store",
              "incremental_daily_rollup"}

# Jobs whose output grows with junk timestamps from 1970 (millions of filled
# hours); checked on the smallest sample only.
LARGE = {"hourly_interpolated", "missing_hours_list", "hourly_spine_coverage"}


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_sample(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    problems = compare(getattr(over_tables, name)(spark, folder), folder, BY_JOB[name])
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(set(BY_JOB) - PUBLISHING - LARGE))
def test_odd_rows(spark, data_dir, name):
    """The copy with nulls, repeated rows and repeated keys."""
    folder = f"{data_dir}/odd"
    problems = compare(getattr(over_tables, name)(spark, folder), folder, BY_JOB[name])
    assert not problems, problems

"""Keys that occur more than once, broadcast or held apart by a bitmap."""

import time
from collections import Counter

import numpy as np
import pytest

from fieldpulse.llm import tables


@pytest.mark.parametrize("most", [tables.BROADCAST_ROWS, 0])
def test_repeated_keys_are_found(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", most)
    rng = np.random.default_rng(8)
    odd = [-1, 0, 2**63 - 7, 5 - 2**63]
    lists = [rng.integers(-(2**63), 2**63 - 1, 20).tolist() for _ in range(200)] + [odd, [], None, odd[:3]]
    lists += [a[:2] + b[5:7] for a, b in zip(lists[:40], lists[20:60])]
    df = spark.createDataFrame(list(enumerate(lists)), "id long, keys array<long>").repartition(5)
    total = sum(len(x or []) for x in lists)
    found = tables.with_repeated_keys(df, "keys", total).select("id", "key").collect()
    times = Counter(k for x in lists for k in x or [])
    want = {(i, k) for i, x in enumerate(lists) for k in x or [] if times[k] > 1}
    assert set(map(tuple, found)) ^ want == set() and len(found) == len(want)


def test_bitmap_has_a_bit_for_each_code(spark):
    rng = np.random.default_rng(9)
    codes = rng.integers(0, 2**40, 20_000)
    sieve = tables._sieve(spark.createDataFrame([(int(c),) for c in codes], "code long"))
    assert np.unpackbits(sieve).sum() == len(np.unique(codes & (tables.SIEVE_BITS - 1)))


def test_shuffled_rows_of_earlier_steps_are_deleted(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def files():
        return set(disk.getAllFiles().mkString("\n").split("\n"))

    before = files()
    tables.saved(spark.range(1000).repartition(7))
    made = files() - before
    assert made
    until = time.time() + 20
    while made & files() and time.time() < until:
        tables.saved(spark.range(1))
    assert not made & files()

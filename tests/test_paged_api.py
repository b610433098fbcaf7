"""The paged API source: requests per slice, slice independence, bounded retries."""

import functools
import os
import sys

import pytest
from pyspark import cloudpickle

from solvelog.sources.paged_api import read_paged, time_slices
from tests import fake_api
from tests.helpers import scratch

cloudpickle.register_pickle_by_value(sys.modules["tests.fake_api"])

AFTER = "2023-12-31T00:00:00.000Z"
UNTIL = "2025-01-01T00:00:00.000Z"


def requests_made(log):
    return sum(len(open(os.path.join(log, f)).read().splitlines()) for f in os.listdir(log))


@pytest.mark.parametrize("records,expected_requests", [(0, 1), (100, 1), (101, 2), (250, 3)])
def test_requests_per_slice(spark, records, expected_requests):
    log = scratch()
    factory = functools.partial(fake_api.FakeApi, {"db1": records}, log)
    rows = read_paged(spark, factory, ["db1"], AFTER, UNTIL, slices=1, backoff_seconds=0).collect()
    assert len(rows) == records
    assert requests_made(log) == expected_requests


def test_many_slices_return_the_same_records(spark):
    counts = {"db1": 333, "db2": 57}
    one = read_paged(spark, functools.partial(fake_api.FakeApi, counts, scratch()), ["db1", "db2"], AFTER, UNTIL,
                     slices=1, backoff_seconds=0)
    many = read_paged(spark, functools.partial(fake_api.FakeApi, counts, scratch()), ["db1", "db2"], AFTER, UNTIL,
                      slices=13, backoff_seconds=0)
    a = sorted((r.id, r.created_time) for r in one.collect())
    b = sorted((r.id, r.created_time) for r in many.collect())
    assert a == b and len(a) == 390 and len(set(a)) == 390


def test_record_on_a_slice_boundary_is_read_once():
    bounds = time_slices(AFTER, UNTIL, 4)
    assert bounds[0][0] == AFTER and bounds[-1][1] == UNTIL
    assert all(bounds[i][1] == bounds[i + 1][0] for i in range(3))


def test_transient_failures_are_retried(spark):
    factory = functools.partial(fake_api.FakeApi, {"db1": 250}, scratch(), fail_every=2)
    assert read_paged(spark, factory, ["db1"], AFTER, UNTIL, slices=1, backoff_seconds=0).count() == 250


def test_persistent_failure_fails_after_bounded_retries(spark):
    factory = functools.partial(fake_api.FakeApi, {"db1": 10}, scratch(), always_fail=True)
    with pytest.raises(Exception, match="kept failing"):
        read_paged(spark, factory, ["db1"], AFTER, UNTIL, slices=1, max_retries=2, backoff_seconds=0).collect()


def test_page_exactly_on_a_slice_boundary_is_read_once(spark):
    after, until = "2023-12-31T23:53:00.000Z", "2024-01-01T00:49:00.000Z"
    assert time_slices(after, until, 2)[0][1] == "2024-01-01T00:21:00.000Z"
    factory = functools.partial(fake_api.FakeApi, {"db1": 20}, scratch())
    rows = read_paged(spark, factory, ["db1"], after, until, slices=2, backoff_seconds=0).collect()
    ids = sorted(r.id for r in rows)
    assert ids == sorted(f"db1-{i}" for i in range(8))

"""Streams over delivered files equal the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
from tests.helpers import T0, feed


def _deliveries(spark):
    first = feed(spark, [("2020-01-01", "A", "1"), ("2020-01-11", "A", "2"),
                         ("2020-01-01", "B", "3")], file_id=1)
    revision = feed(spark, [("2020-01-11", "A", "20"), ("2020-01-01", "B", "bad")],
                    file_id=2, received_at=T0 + dt.timedelta(days=10))
    late = feed(spark, [("1999-01-01", "A", "7"), ("2020-01-01", None, "9")],
                file_id=3, received_at=T0 + dt.timedelta(days=2000))
    return [first, revision, first, late]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_seen_requests_are_readable_after_a_stopped_first_write(spark, scratch):
    import os

    from panelcast.streaming.requests import _earlier
    os.makedirs(f"{scratch}/seen/_temporary")
    assert _earlier(spark, f"{scratch}/seen", 1).count() == 0
    spark.createDataFrame([(7,)], "request_id long").write.parquet(f"{scratch}/seen/batch=0")
    assert [r["request_id"] for r in _earlier(spark, f"{scratch}/seen", 1).collect()] == [7]

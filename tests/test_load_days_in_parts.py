"""Load days that arrive in several files: line table, customer totals and activity bitmaps."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopsight.plans.cohorts import calendar_cohort_retention
from shopsight.sources.invoices import RAW_LINE_SCHEMA
from shopsight.streaming import activity, incremental
from shopsight.streaming.incremental import merge_customer_totals, merge_load_days, read_line_table


def _line(i, customer, bought, loaded, price="2.00"):
    bought, loaded = dt.datetime.fromisoformat(bought), dt.datetime.fromisoformat(loaded)
    return (i, f"5{i}", "22423", "CAKE STAND", 1, bought, Decimal(price), customer, "UK", loaded)


MORNING = [_line(1, 10, "2011-01-05 10:00", "2011-01-05 11:00"), _line(2, 40_000, "2011-01-05 10:30", "2011-01-05 11:00")]
EVENING = [_line(3, 10, "2011-01-05 17:00", "2011-01-05 18:00"), _line(4, None, "2011-01-05 17:00", "2011-01-05 18:00")]
# The last line is late: it makes customer 20 a buyer of an earlier month.
LATER = [_line(5, 20, "2011-04-02 09:00", "2011-04-02 10:00"), _line(6, 10, "2011-04-02 09:00", "2011-04-02 10:00"),
         _line(7, 20, "2011-02-01 09:00", "2011-04-03 10:00")]


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("whole_feed", [True, False])
def test_evening_file_joins_the_morning_file(spark, scratch, whole_feed):
    lines, progress = os.path.join(scratch, "lines"), os.path.join(scratch, "progress")
    morning = spark.createDataFrame(MORNING, RAW_LINE_SCHEMA)
    evening = spark.createDataFrame((MORNING if whole_feed else []) + EVENING, RAW_LINE_SCHEMA)
    assert merge_load_days(morning, lines, progress) == [dt.date(2011, 1, 5)]
    assert merge_load_days(evening, lines, progress) == [dt.date(2011, 1, 5)]
    assert merge_load_days(evening, lines, progress) == []
    assert sorted(r.line_id for r in read_line_table(spark, lines).collect()) == [1, 2, 3, 4]
    merge_load_days(morning, lines, progress)
    assert read_line_table(spark, lines).count() == 4


def test_customer_totals_follow_a_day_in_parts_after_a_stop(spark, scratch, monkeypatch):
    merge_customer_totals(spark.createDataFrame(MORNING, RAW_LINE_SCHEMA), scratch)
    evening = spark.createDataFrame(EVENING, RAW_LINE_SCHEMA)

    def stop(*args):
        raise RuntimeError("stopped before the totals were written")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_table", stop)
        with pytest.raises(RuntimeError):
            merge_customer_totals(evening, scratch)
    totals = merge_customer_totals(evening, scratch)
    assert _rows(totals.select("customer_id", "frequency")) == [(10, 2), (40_000, 1)]


def test_activity_grows_by_load_day(spark, scratch):
    for part in (MORNING, EVENING, EVENING, LATER):
        activity.merge_activity(spark.createDataFrame(part, RAW_LINE_SCHEMA), scratch)
    active = activity.read_activity(spark, scratch)
    everything = spark.createDataFrame(MORNING + EVENING + LATER, RAW_LINE_SCHEMA)
    assert _rows(activity.calendar_retention(active)) == _rows(calendar_cohort_retention(everything))
    assert _rows(activity.customer_flow(active)) == [
        (dt.date(2011, 1, 1), 2, 2, 0, 0, 0),
        (dt.date(2011, 2, 1), 1, 1, 0, 0, 2),
        (dt.date(2011, 3, 1), 0, 0, 0, 0, 1),
        (dt.date(2011, 4, 1), 2, 0, 0, 2, 0),
    ]


def test_no_activity(spark, scratch):
    activity.merge_activity(spark.createDataFrame([], RAW_LINE_SCHEMA), scratch)
    active = activity.read_activity(spark, scratch)
    assert active.count() == activity.calendar_retention(active).count() == activity.customer_flow(active).count() == 0

"""Clocks are local times: results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedrecon.functions.clock import local_timestamp
from feedrecon.plans import reconcile as rec_jobs
from feedrecon.plans import reports as rep_jobs


@pytest.mark.parametrize("zone", ["Europe/Oslo", "America/Los_Angeles"])
def test_results_do_not_depend_on_the_session_zone(spark, tables_dirs, zone):
    odd = tables_dirs["odd"]
    jobs = (rec_jobs.grace_filter, rep_jobs.late_events, rep_jobs.backlog_by_status, rep_jobs.feed_lag)
    before = [sorted(map(tuple, job(spark, odd).collect()), key=str) for job in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = [sorted(map(tuple, job(spark, odd).collect()), key=str) for job in jobs]
        literal = spark.range(1).select(local_timestamp(datetime(2023, 3, 26, 2, 30)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert after == before
    assert literal == datetime(2023, 3, 26, 2, 30)

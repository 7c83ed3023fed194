"""Validation of the raw query parameters received by the feed API.

Each route has its own fields and rules, run in order; the first failure
wins. Parsed values of a request's own route are returned, null after a
failure, and null for the other routes' fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions import validation as va
from feedrecon.sources import tables as tb

EVENTS_ROUTE = "/hendelser"
START_ROUTE = "/hendelser/start"
VALIDATION_TODAY = dt.date(2024, 1, 31)


def route_fields(today: dt.date):
    """The rule chains of each route, in the service's order."""
    events = [
        va.Field(
            "fraSekvensnummer",
            F.col("fraSekvensnummer"),
            [va.as_long("invalid"), va.positive("not_positive"), va.default(0)],
            output="from_seq",
        ),
        va.Field("antall", F.col("antall"), [va.as_int("invalid"), va.positive("not_positive"), va.default(10)], output="page_limit"),
    ]
    start = [
        va.Field(
            "dato",
            F.col("dato"),
            [va.as_iso_date("invalid"), va.required("required"), va.refine(lambda d: d <= F.lit(today), "future")],
            output="start_day",
        )
    ]
    record = [
        va.Field(
            "hendelseidentifikator",
            F.col("hendelseidentifikator"),
            [va.required("required"), va.non_blank("blank")],
            output="record_id",
        )
    ]
    return events, start, record


def validate_requests_frame(requests: DataFrame, today: dt.date = VALIDATION_TODAY) -> DataFrame:
    """Parsed parameters and first failure per request, by route."""
    events, start, record = route_fields(today)
    ev_values, ev_err = va.run_fields(events)
    st_values, st_err = va.run_fields(start)
    _, rc_err = va.run_fields(record)
    route = F.col("route")
    is_events = route == F.lit(EVENTS_ROUTE)
    is_start = route == F.lit(START_ROUTE)
    error = F.when(is_events, ev_err).when(is_start, st_err).otherwise(rc_err)
    ok = error.isNull()
    return requests.select(
        "request_id",
        F.when(is_events & ok, ev_values["from_seq"]).cast("bigint").alias("from_seq"),
        F.when(is_events & ok, ev_values["page_limit"]).cast("int").alias("page_limit"),
        F.when(is_start & ok, st_values["start_day"]).alias("start_day"),
        error.getField("field").alias("error_field"),
        error.getField("code").alias("error_code"),
    )


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every received feed API request."""
    return validate_requests_frame(tb.feed_requests(spark, tables_dir))

"""Request validation: the rule semantics case by case, and a brute-force check over landed requests."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from feedrecon.functions import validation as va
from feedrecon.plans import validate as validate_jobs
from feedrecon.sources import tables as tb


def parse(spark, values, rules):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = va.validate_table(df, [va.Field("v", F.col("v"), rules)], keep=["v"])
    return [(r.v, r[1], r.error_code) for r in out.collect()]


def test_as_int_cases(spark):
    got = parse(spark, ["+7", " 12 ", "1.5", "2147483648", None, "-0", "١٢", "+", "7\t"], [va.as_int()])
    assert got == [
        ("+7", 7, None),
        (" 12 ", None, "invalid"),
        ("1.5", None, "invalid"),
        ("2147483648", None, "invalid"),
        (None, None, None),
        ("-0", 0, None),
        ("١٢", 12, None),
        ("+", None, "invalid"),
        ("7\t", None, "invalid"),
    ]


def test_as_iso_date_cases(spark):
    got = parse(spark, ["2024-01-05", "2024-1-5", "2024-02-30", "2024", "2024-01-05T00:00", None], [va.as_iso_date()])
    assert [(v, c) for v, _, c in got] == [
        ("2024-01-05", None),
        ("2024-1-5", "invalid"),
        ("2024-02-30", "invalid"),
        ("2024", "invalid"),
        ("2024-01-05T00:00", "invalid"),
        (None, None),
    ]
    assert got[0][1] == dt.date(2024, 1, 5)


def test_non_blank_counts_tabs_and_unicode_spaces(spark):
    got = parse(spark, ["\t", "  ", " ", "", "a b", None], [va.required(), va.non_blank()])
    assert [c for _, _, c in got] == ["blank", "blank", "blank", "blank", None, "required"]


def test_rules_run_in_order(spark):
    # The default after 'positive' is never checked; a negative fails before the default applies.
    got = parse(spark, [None, "-3", "5"], [va.as_long(), va.positive(), va.default(0)])
    assert got == [(None, 0, None), ("-3", None, "not_positive"), ("5", 5, None)]
    ranged = parse(spark, ["3", "11", None], [va.as_int(), va.in_range(1, 10)])
    assert [c for _, _, c in ranged] == [None, "out_of_range", None]


# Brute-force versions of the service's rules, for comparison.
def _integer(text, bits):
    if text is None:
        return None, None
    if not re.fullmatch(r"[+-]?\d+", text) or not all(ch in "+-" or ch.isdecimal() for ch in text):
        return None, "invalid"
    sign = -1 if text[0] == "-" else 1
    digits = text.lstrip("+-")
    value = sign * int("".join(str(unicodedata.decimal(ch)) for ch in digits))
    if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        return None, "invalid"
    return value, None


def _blank(text):
    return all((ch.isspace() and ch != "\x85") or unicodedata.category(ch) in ("Zs", "Zl", "Zp") for ch in text)


def _date(text):
    if text is None:
        return None, None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None, "invalid"
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date(), None
    except ValueError:
        return None, "invalid"


def brute_force(row, today):
    if row.route == validate_jobs.EVENTS_ROUTE:
        out = {}
        for name, raw, bits, fallback in (("fraSekvensnummer", row.fraSekvensnummer, 64, 0), ("antall", row.antall, 32, 10)):
            value, err = _integer(raw, bits)
            if err:
                return None, None, None, name, err
            if value is not None and value <= 0:
                return None, None, None, name, "not_positive"
            out[name] = fallback if value is None else value
        return out["fraSekvensnummer"], out["antall"], None, None, None
    if row.route == validate_jobs.START_ROUTE:
        value, err = _date(row.dato)
        if err:
            return None, None, None, "dato", err
        if value is None:
            return None, None, None, "dato", "required"
        if value > today:
            return None, None, None, "dato", "future"
        return None, None, value, None, None
    if row.hendelseidentifikator is None:
        return None, None, None, "hendelseidentifikator", "required"
    if _blank(row.hendelseidentifikator):
        return None, None, None, "hendelseidentifikator", "blank"
    return None, None, None, None, None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_requests_match_brute_force(spark, tables_dirs, folder):
    requests = tb.feed_requests(spark, tables_dirs[folder])
    want = {r.request_id: brute_force(r, validate_jobs.VALIDATION_TODAY) for r in requests.collect()}
    got = {
        r.request_id: (r.from_seq, r.page_limit, r.start_day, r.error_field, r.error_code)
        for r in validate_jobs.validate_requests(spark, tables_dirs[folder]).collect()
    }
    assert got == want

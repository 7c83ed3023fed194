"""Ordered validation rules for text parameters, as Spark column expressions.

A field runs its rules in order; each rule may change the value (parse,
default) and may fail with a code. Over a table, every row gets the parsed
values and its first failure as ``error_field`` and ``error_code``. The rules
are built-in expressions only, so validation runs inside generated code with
no Python per row.

Parsing is strict: white space is never trimmed, numbers are an optional
sign and decimal digits (any script's decimal digits count, as they do for
the service's integer parser), and dates are exactly ``YYYY-MM-DD`` in ASCII
digits and must exist.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal digits of any script, as a regex class, and white space as the
# service's blank test counts it (Java white space plus Unicode separators).
INTEGER_TEXT = r"^[+-]?\p{Nd}+\z"
BLANK_TEXT = r"^[\p{javaWhitespace}\p{Z}]*\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit character and its ASCII digit, built from the Unicode database."""
    source, target = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(text: Column) -> Column:
    """``text`` with every decimal digit of any script replaced by its ASCII digit."""
    source, target = _digit_table()
    return F.translate(text, source, target)


def parse_integer(text: Column, kind: str) -> Column:
    """Strictly parse an optionally signed decimal integer to ``kind`` ('int' or 'bigint'); null if invalid."""
    ok = text.rlike(INTEGER_TEXT)
    return F.when(ok, ascii_digits(text).try_cast(kind))


def strict_iso_date(text: Column) -> Column:
    """An exact ``YYYY-MM-DD`` text of a real date as a date, else null."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    exact = text.rlike(ISO_DATE_TEXT) & (F.date_format(parsed, "yyyy-MM-dd") == text)
    return F.when(exact, parsed)


@dataclass(frozen=True)
class Rule:
    """One step of a field's chain: ``apply(value) -> (new value, failed)`` with a failure ``code``."""

    code: str | None
    apply: Callable[[Column], tuple[Column, Column]]


def required(code: str = "required") -> Rule:
    return Rule(code, lambda v: (v, v.isNull()))


def default(value) -> Rule:
    return Rule(None, lambda v: (F.coalesce(v, F.lit(value)), F.lit(False)))


def non_blank(code: str = "blank") -> Rule:
    return Rule(code, lambda v: (v, F.coalesce(v.rlike(BLANK_TEXT), F.lit(False))))


def as_int(code: str = "invalid") -> Rule:
    def apply(v: Column):
        parsed = parse_integer(v, "int")
        return parsed, v.isNotNull() & parsed.isNull()

    return Rule(code, apply)


def as_long(code: str = "invalid") -> Rule:
    def apply(v: Column):
        parsed = parse_integer(v, "bigint")
        return parsed, v.isNotNull() & parsed.isNull()

    return Rule(code, apply)


def as_iso_date(code: str = "invalid") -> Rule:
    def apply(v: Column):
        parsed = strict_iso_date(v)
        return parsed, v.isNotNull() & parsed.isNull()

    return Rule(code, apply)


def in_range(low, high, code: str = "out_of_range") -> Rule:
    """Inclusive bounds; a null passes."""
    return Rule(code, lambda v: (v, F.coalesce(~v.between(F.lit(low), F.lit(high)), F.lit(False))))


def positive(code: str = "not_positive") -> Rule:
    """Greater than zero; a null passes."""
    return Rule(code, lambda v: (v, F.coalesce(v <= F.lit(0), F.lit(False))))


def refine(predicate: Callable[[Column], Column], code: str) -> Rule:
    """Any column predicate on the value; a null passes."""
    return Rule(code, lambda v: (v, F.coalesce(~predicate(v), F.lit(False))))


@dataclass(frozen=True)
class Field:
    """A parameter: its output name, its source column and its rules in order."""

    name: str
    source: Column
    rules: Sequence[Rule]
    output: str | None = None


def run_fields(fields: Sequence[Field]) -> tuple[dict[str, Column], Column]:
    """Parsed value per field and the first failure, ``struct(field, code)`` or null, over ``fields`` in order."""
    values: dict[str, Column] = {}
    failures: list[Column] = []
    for field in fields:
        value = field.source
        for rule in field.rules:
            value, failed = rule.apply(value)
            if rule.code is not None:
                failures.append(
                    F.when(failed, F.struct(F.lit(field.name).alias("field"), F.lit(rule.code).alias("code")))
                )
        values[field.output or field.name] = value
    first = F.coalesce(*failures) if failures else F.lit(None)
    return values, first


def validate_table(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, each field's parsed value (null after any failure), ``error_field`` and ``error_code``."""
    values, first = run_fields(fields)
    failed = first.isNotNull()
    return df.select(
        *keep,
        *[F.when(~failed, v).alias(name) for name, v in values.items()],
        first.getField("field").alias("error_field"),
        first.getField("code").alias("error_code"),
    )

"""The change feed read straight from the feed service, as a Spark data source.

The service answers ``fetch_page(after_seq, limit)`` with a page of events
after a cursor (``{"hendelser": [...]}``), at most ``limit`` of them. The
page function is injected, so authentication and transport stay with the
caller; a page that fails is tried up to three times with waits of 4 and 8
seconds.

For a backfill with a known range, the batch reader splits ``(after_seq,
until_seq]`` into ``partitions`` ranges and pages through each range in its
own task. Following the head is sequential (the service has no call for the
latest sequence number), so the stream reader reads one page per
micro-batch and keeps the cursor as its offset; Spark's checkpoint holds it.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader

REMOTE_EVENT_DDL = (
    "seq bigint, event_uuid string, source_id bigint, entity_id bigint, registered_at timestamp_ntz, "
    "event_type string, municipality string, landed_at timestamp_ntz"
)

# JSON field names of an event, in the column order above.
JSON_FIELDS = (
    "sekvensnummer",
    "hendelseidentifikator",
    "skatteetatensEiendomsidentifikator",
    "matrikkelUnikIdentifikator",
    "registreringstidspunkt",
    "hendelsestype",
    "kommunenummer",
)

_OFFSET = re.compile(r"(:[0-9.]+)(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def local_time(text: str | None) -> datetime | None:
    """An ISO date-time text as a local time; a trailing 'Z' or offset is dropped, fractions kept."""
    if text is None:
        return None
    try:
        return datetime.fromisoformat(_OFFSET.sub(r"\1", text))
    except ValueError:
        return None


def whole_number(value: object) -> int | None:
    """A 64-bit number, also one sent as text; None for anything else."""
    try:
        number = int(value) if isinstance(value, (int, str)) and not isinstance(value, bool) else None
    except ValueError:
        return None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def plain_text(value: object) -> str | None:
    """Text as it is and a number as text; None for an object or a list."""
    return value if isinstance(value, str) else None if value is None or isinstance(value, (dict, list)) else json.dumps(value)


# How each field is read; one of the wrong type is null and costs only itself.
READ_FIELD = (whole_number, plain_text, whole_number, whole_number, lambda value: local_time(plain_text(value)), plain_text, plain_text)


def page_rows(body: str | dict, landed_at: datetime) -> list[tuple]:
    """The event rows of one page body; a null list gives none.

    Raises ValueError for a body that is no page: not JSON, not an object, or one without a list of events.
    """
    page = json.loads(body) if isinstance(body, str) else body
    if not isinstance(page, dict) or not isinstance(page.get("hendelser", ""), (list, type(None))):
        raise ValueError("the answer is not a feed page")
    rows = []
    for item in page["hendelser"] or []:
        fields = item if isinstance(item, dict) else {}
        rows.append((*(read(fields.get(name)) for read, name in zip(READ_FIELD, JSON_FIELDS)), landed_at))
    return rows


def fetch_with_retry(
    fetch_page: Callable[[int | None, int], str | dict],
    after_seq: int | None,
    limit: int,
    attempts: int = 3,
    waits: tuple[float, ...] = (4.0, 8.0),
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple]:
    """The rows of one page, tried up to ``attempts`` times; the last error is raised.

    An answer that is no page counts as a failed attempt.
    """
    for i in range(attempts):
        try:
            return page_rows(fetch_page(after_seq, limit), datetime.now())
        except Exception:
            if i == attempts - 1:
                raise
            sleep(waits[min(i, len(waits) - 1)] if waits else 0.0)
    raise RuntimeError("no attempt made")


class SeqRange(InputPartition):
    """Events with ``low < seq <= high`` (``high`` None: to the head of the feed)."""

    def __init__(self, low: int | None, high: int | None):
        self.low = low
        self.high = high


def make_remote_feed_source(
    fetch_page: Callable[[int | None, int], str | dict],
    name: str = "feedrecon_remote_feed",
    attempts: int = 3,
    waits: tuple[float, ...] = (4.0, 8.0),
    sleep: Callable[[float], None] = time.sleep,
) -> type[DataSource]:
    """A data source class over ``fetch_page``; register it with ``spark.dataSource.register``.

    Options: ``after_seq`` (exclusive start, default unset), ``until_seq``
    (inclusive end, default the head), ``partitions`` (default 1; needs
    ``until_seq``), ``page_size`` (default 1000).
    """

    def read_range(low: int | None, high: int | None, page_size: int) -> Iterator[tuple]:
        cursor = low
        while True:
            rows = fetch_with_retry(fetch_page, cursor, page_size, attempts, waits, sleep)
            seqs = [r[0] for r in rows if r[0] is not None]
            reached = cursor
            for row in rows:
                if row[0] is None:  # belongs to the range in which it stands, and is quarantined later
                    if high is None or reached is None or reached < high:
                        yield row
                    continue
                if (cursor is None or row[0] > cursor) and (high is None or row[0] <= high):
                    yield row
                reached = row[0] if reached is None else max(reached, row[0])
            if len(rows) < page_size:
                return
            if not seqs:
                raise ValueError(f"a full page after {cursor} has no sequence number to go on from")
            cursor = max(seqs) if cursor is None else max(cursor, max(seqs))
            if high is not None and cursor >= high:
                return

    class RemoteFeedReader(DataSourceReader):
        def __init__(self, options):
            self.after = int(options["after_seq"]) if options.get("after_seq") else None
            self.until = int(options["until_seq"]) if options.get("until_seq") else None
            self.parts = int(options.get("partitions", 1))
            self.page_size = int(options.get("page_size", 1000))

        def partitions(self):
            if self.until is None or self.parts <= 1:
                return [SeqRange(self.after, self.until)]
            start = self.after if self.after is not None else 0
            step = max(1, -(-(self.until - start) // self.parts))
            bounds = list(range(start, self.until, step)) + [self.until]
            return [SeqRange(lo, hi) for lo, hi in zip(bounds[:-1], bounds[1:])]

        def read(self, partition: SeqRange):
            yield from read_range(partition.low, partition.high, self.page_size)

    class RemoteFeedStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.after = int(options["after_seq"]) if options.get("after_seq") else None
            self.page_size = int(options.get("page_size", 1000))

        def initialOffset(self):
            return {"cursor": self.after}

        def read(self, start):
            cursor = start.get("cursor")
            page = fetch_with_retry(fetch_page, cursor, self.page_size, attempts, waits, sleep)
            rows = [r for r in page if r[0] is None or cursor is None or r[0] > cursor]
            seqs = [r[0] for r in rows if r[0] is not None]
            end = {"cursor": max(seqs) if seqs else cursor}
            return iter(rows), end

        def readBetweenOffsets(self, start, end):
            return read_range(start.get("cursor"), end.get("cursor"), self.page_size)

    class RemoteFeed(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return REMOTE_EVENT_DDL

        def reader(self, schema):
            return RemoteFeedReader(self.options)

        def simpleStreamReader(self, schema):
            return RemoteFeedStreamReader(self.options)

    return RemoteFeed

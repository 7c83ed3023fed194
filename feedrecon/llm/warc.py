"""Web archives: write pages as WARC records, read them back, and merge their indexes into capture histories.

Spark's text writer puts the records into gzipped archives, so any file system
that Spark can reach will do. Pages whose payload another page already holds
become revisit records. Every archive gives an index run sorted by URL key,
capture time and page; range-partitioned slices of all runs are merged with a
loser tree into one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from math import ceil
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common
from feedrecon.session import new_run_dir

ARCHIVE_BYTES = 16_000_000  # aimed size of an archive, as one is parsed in memory
REVISIT_BYTES = 1000  # shorter payloads are always stored in full
_END = "\r\n"
_RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
INDEX = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
    "url_key string, captured_at string, archive string, position long, record_bytes long"
)
ORDER = ["url_key", "captured_at", "page_id"]


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html and, if there, a timestamp ``captured_at``) as archives under ``path``.

    Of equal payloads of at least ``REVISIT_BYTES`` the one with the largest page_id is stored as a response and the
    others refer to it. Null html counts as empty; a null URL is left out of the record; white space and control
    characters in a URL are written as %20. A missing capture time is the time of writing.
    """
    captured = F.coalesce(F.col("captured_at"), F.current_timestamp()) if "captured_at" in pages.columns else F.current_timestamp()
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    archives = max(1, ceil((digests.agg(F.sum("size")).first()[0] or 0) / archive_bytes))
    large = digests.where(F.col("size") >= REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))

    def urn(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    known = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(2 * _END),
    )
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"), line("WARC-Type", F.when(known, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("payload").cast("binary")))),
        line("WARC-Refers-To", urn("refers_to")),
        line("WARC-Profile", F.when(known, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length("http") + F.when(known, 0).otherwise(F.octet_length("payload"))).cast("string")),
        F.lit(_END),
    )
    (
        pages.select("page_id", "url", payload.alias("payload"), F.to_utc_timestamp(captured, F.current_timezone()).alias("captured"))
        .repartition(archives, "page_id").join(revisits, "page_id", "left")
        .withColumn("http", http)
        .select(F.concat(header, "http", F.when(known, "").otherwise(F.col("payload"))))
        .write.option("lineSep", 2 * _END).text(path, compression="gzip")
    )


def url_key(url: str) -> str:
    """The URL with its host reversed and without scheme, port, ``www`` and fragment, so that sites sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(position, length, headers, block) of every record, found by the lengths that the headers give."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        first, *lines = archive[at:end].decode().split(_END)
        if not first.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(x.split(": ", 1) for x in lines)
        start, size = end + 4, int(headers["Content-Length"])
        yield at, start + size + 4 - at, headers, archive[start : start + size]
        at = start + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of every record under ``path``; each payload is checked against its digest and length."""

    def parse(frames):
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                run = []
                for at, size, headers, block in records(gzip.decompress(content) if content else b""):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record at byte {at} of {name}")
                    refers = _RECORD_ID.fullmatch(headers.get("WARC-Refers-To", ""))
                    url = headers.get("WARC-Target-URI")
                    run.append((
                        int(_RECORD_ID.fullmatch(headers["WARC-Record-ID"])[1]), length, digest, headers["WARC-Type"],
                        int(refers[1]) if refers else None, url, url_key(url or ""), headers["WARC-Date"], name, at, size,
                    ))
                run.sort(key=_key)
                yield _frame(run)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(parse, INDEX)


def _key(entry: tuple) -> tuple:
    return entry[6], entry[7], entry[0]


def _frame(entries: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(entries, columns=[x.split()[0] for x in INDEX.split(", ")])
    return frame.astype({"refers_to": "Int64"})


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """One sorted stream from sorted runs, with a loser tree: each entry costs one comparison per level."""
    end = (1,)
    k = len(runs)
    places = [0] * k
    heads = [(0, *_key(run[0])) if run else end for run in runs]
    losers = [-1] * k

    def replay(run: int) -> int:
        """Play a run's new head up to the root; the loser of each match stays in the tree."""
        node = (run + k) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = run
                return -1
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        last = replay(run)
        winner = last if last >= 0 else winner
    while k and heads[winner] != end:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        heads[winner] = (0, *_key(run[places[winner]])) if places[winner] < len(run) else end
        winner = replay(winner)


def capture_histories(index: DataFrame) -> DataFrame:
    """All index entries in one order by URL key, capture time and page, over range partitions.

    A range holds a slice of every run. Equal URL keys may span ranges, so that one much captured URL is no hot spot.
    """

    def work(frames):
        runs: dict[str, list[tuple]] = {}
        for frame in frames:
            frame = frame.astype(object).where(frame.notna(), None)
            for entry in frame.itertuples(index=False, name=None):
                runs.setdefault(entry[8], []).append(entry)
        merged, block = merge(list(runs.values())), []
        for entry in merged:
            block.append(entry)
            if len(block) == 10_000:
                yield _frame(block)
                block = []
        yield _frame(block)

    ranges = index.repartitionByRange(common.partitions(index.sparkSession), *ORDER)
    return ranges.sortWithinPartitions("archive", *ORDER).mapInPandas(work, INDEX)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return their merged index, one row per page."""
    path = new_run_dir(spark, "archives")
    write_archives(common.table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    return capture_histories(common.stored(read_archives(spark, path), "archive-index"))

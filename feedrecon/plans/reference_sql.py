"""The reference SQL of every job that has one, by query name.

Each statement is DuckDB SQL over the landed tables registered as views of
the same names, and states exactly what the job returns. Jobs whose result
is not fixed (approximate quantiles, streaming runs whose timing shows in
the output) or that need parsing DuckDB cannot express (validation of
Unicode digits) have none; their tests compare with brute-force versions.
"""

from __future__ import annotations

from feedrecon.plans import enrich, ingest, pages, reconcile, reports
from feedrecon.plans import sql_parts as _sql


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    modules = (ingest, enrich, reconcile, reports, pages)
    out: dict[str, str] = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    streamed = {
        "ingest_feed_stream": ingest.INGEST_FEED_SQL,
        "stream_status_counts": STREAM_STATUS_COUNTS_SQL,
        "stream_land_pages": pages.LAND_FEED_PAGES_SQL,
    }
    out.update(streamed)
    return out


# Status counts of the state after ingesting the whole feed.
STREAM_STATUS_COUNTS_SQL = (
    "WITH "
    + _sql.INGESTED
    + """
SELECT s.status, count(i.status) AS documents
FROM (VALUES ('KREVER_SYNKRONISERING'), ('SYNKRONISERT'), ('FEIL'), ('SLETTET')) AS s(status)
LEFT JOIN ingested i ON i.status = s.status
GROUP BY s.status"""
)

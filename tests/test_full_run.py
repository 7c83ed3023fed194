"""A sync over three landings: new units, then late and repeated events, then a deletion, with fetches that fail."""

from __future__ import annotations

from datetime import timedelta

from feedrecon import schemas
from feedrecon.operators import reports
from feedrecon.sources.store import SyncStore
from feedrecon.streaming import ingest as stream_ops

from .builders import T0, owner, payload


def test_three_landings(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up units 11 to 15; unit 14's record is missing from the record table.
    landings = [
        [(1, 11, "ny"), (2, 12, "ny"), (4, 13, "ny"), (5, 14, "ny")],
        [(3, 12, "endret"), (2, 12, "ny"), (7, 11, "endret"), (6, 11, "endret")],
        [(8, 13, "slettet"), (9, 15, "ny"), (8, 13, "slettet")],
    ]
    records = spark.createDataFrame(
        [(f"e{s}", T0 + timedelta(days=1), payload(u, [owner("1")], f"e{s}")) for part in landings for s, u, _ in part if u != 14],
        schemas.PAYLOADS,
    ).dropDuplicates(["event_uuid"])
    store = SyncStore(spark, str(tmp_path / "store"), spark.createDataFrame([], schemas.STATE))
    seen = []
    for i, part in enumerate(landings):
        rows = [(s, f"e{s}", 1, u, T0 + timedelta(seconds=s), kind, "0301", T0 + timedelta(minutes=i)) for s, u, kind in part]
        spark.createDataFrame(rows, schemas.LANDED_EVENT).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        (file,) = (tmp_path / f"part{i}").glob("*.parquet")
        (landing / f"{i}.parquet").symlink_to(file)
        feed = stream_ops.read_feed_stream(spark, str(landing), max_files_per_trigger=1)
        stream_ops.stream_ingest(feed, store, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        stream_ops.drain_pending(store, records)
        counts = {r.status: r.documents for r in reports.status_counts(store.state()).collect()}
        seen.append((store.cursor(), counts["SYNKRONISERT"], counts["FEIL"], counts["SLETTET"]))
    assert seen == [(5, 3, 1, 0), (7, 3, 1, 0), (9, 3, 1, 1)]
    assert {r.entity_id: r.event.seq for r in store.state().collect()} == {11: 7, 12: 3, 13: 8, 14: 5, 15: 9}
    assert store.log().count() == 9

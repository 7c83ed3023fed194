"""Feed page outcomes and decoding on made-up page bodies, including broken ones."""

from __future__ import annotations

from datetime import datetime

from feedrecon import schemas
from feedrecon.plans import pages as page_jobs
from feedrecon.sources import feed
from feedrecon.sources.store import SyncStore

EVENT = (
    '{"sekvensnummer": 5, "hendelseidentifikator": "u5", "matrikkelUnikIdentifikator": 9, '
    '"registreringstidspunkt": "2024-01-02T03:04:05.25Z", "hendelsestype": "ny", "kommunenummer": "0301"}'
)
# Made-up page bodies for the test, several of them deliberately broken.
BODIES = [
    (1, 200, '{"hendelser": [' + EVENT + ', {"sekvensnummer": 6, "kommunenummer": null}]}', "ok", 2),
    (2, 200, '{"hendelser": null}', "empty", 0),
    (3, 200, '{"hendelser": []}', "empty", 0),
    (4, 200, "{}", "corrupt", 0),
    (5, 200, '{"kode": "X", "melding": "y"}', "corrupt", 0),
    (6, 200, '{"hendelser": [' + EVENT[:40], "corrupt", 0),
    (7, 200, "[1, 2]", "corrupt", 0),
    (9, 200, '{"hendelser": [' + EVENT + ']} trailing', "corrupt", 0),
    (10, 200, '{"hendelser": [{"sekvensnummer": "x", "kommunenummer": 301}, {"sekvensnummer": "12"}, 3]}', "ok", 3),
    (8, 503, '{"kode": "TEKNISK-FEIL"}', "error", 0),
]


def pages(spark):
    rows = [(pid, 0, 1000, datetime(2024, 1, 1), status, body) for pid, status, body, _, _ in BODIES]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_outcomes(spark):
    got = {r.page_id: (r.outcome, len(r.items or [])) for r in feed.page_outcomes(pages(spark)).collect()}
    assert got == {pid: (outcome, n) for pid, _, _, outcome, n in BODIES}


def test_decode_and_quarantine(spark):
    decoded = feed.feed_decode(pages(spark)).orderBy("page_id", "item_pos").collect()
    assert [(r.page_id, r.item_pos, r.seq) for r in decoded] == [
        (1, 0, 5), (1, 1, 6), (10, 0, None), (10, 1, 12), (10, 2, None)
    ]
    assert decoded[2].municipality == "301"
    first = decoded[0]
    assert first.registered_at == datetime(2024, 1, 2, 3, 4, 5, 250000)
    assert (first.event_uuid, first.entity_id, first.source_id, first.municipality) == ("u5", 9, None, "0301")
    quarantined = {r.page_id: r.reason for r in feed.page_quarantine(pages(spark)).collect()}
    assert quarantined == {4: "unparsable_body", 5: "unparsable_body", 6: "unparsable_body", 7: "unparsable_body", 9: "unparsable_body", 8: "http_status_503"}


def test_quotes_and_nested_values(spark):
    """Single-quoted text is no JSON, and an object is no event type; both bodies are made up."""
    bodies = ["{'hendelser': []}", '{"hendelser": [{"sekvensnummer": 1, "hendelsestype": {"navn": "ny"}, "kommunenummer": ["0301"]}]}']
    rows = spark.createDataFrame([(i, 0, 1000, datetime(2024, 1, 1), 200, b) for i, b in enumerate(bodies)], schemas.FEED_PAGES)
    assert {r.page_id: r.outcome for r in feed.page_outcomes(rows).collect()} == {0: "corrupt", 1: "ok"}
    assert [(r.seq, r.event_type, r.municipality) for r in feed.feed_decode(rows).collect()] == [(1, None, None)]


def feed_page(after_seq, limit):
    """A made-up feed service: one cursor is down for good, one sends an error page, one an event without a seq."""
    if after_seq == 100:
        raise OSError("made-up connection reset")
    if after_seq == 200:
        return "<html>made-up error page</html>"
    if after_seq == 300:
        return '{"hendelser": null}'
    return '{"hendelser": [{"sekvensnummer": %d}, {"kommunenummer": "0301"}, {"sekvensnummer": "7"}]}' % (after_seq + 1)


def test_fetched_pages_are_landed_and_exhausted_cursors_kept(spark, tmp_path):
    store, waits = SyncStore(spark, str(tmp_path)), []
    cursors = spark.createDataFrame([(c,) for c in (0, 100, 200, 300, 400)], "after_seq long")
    log = page_jobs.fetch_pages(store, cursors, page_jobs.remote_pages(feed_page), sleep=waits.append)
    got = {}
    for r in log.orderBy("after_seq", "attempt").collect():
        got.setdefault(r.after_seq, []).append((r.outcome, r.events))
    failed = [("retry", 0), ("retry", 0), ("exhausted", 0)]
    assert got == {0: [("success", 3)], 100: failed, 200: failed, 300: [("success", 0)], 400: [("success", 3)]} and waits == [4.0, 8.0]
    assert sorted(r.seq for r in store.log().collect()) == [1, 7, 401]
    assert store.read_extra("event_quarantine", "seq long, municipality string").collect() == [(None, "0301")] * 2
    assert {r.after_seq for r in page_jobs.exhausted_cursors(store).collect()} == {100, 200}

    # The next run asks for those alone, and appends nothing twice.
    page_jobs.fetch_pages(store, page_jobs.exhausted_cursors(store), page_jobs.remote_pages(lambda after, _: feed_page(0, 1)), waits=())
    assert page_jobs.exhausted_cursors(store).isEmpty() and store.log().count() == 3

"""Versions of the discrepancy table on small tables of random rows, all made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import pseudonyms
from feedrecon.operators import history
from feedrecon.operators import reconcile as rec
from feedrecon.plans import reconcile, sync, versions
from feedrecon.sources import sinks
from feedrecon.sources import tables as tb
from feedrecon.sources.store import SyncStore

from .builders import frame, landed, owner, payload, person, register_owner, state_row

IDS = [f"{i:03d}" for i in range(12)] + ["", " 1", "1"]
KINDS = (*schemas.ID_PRIORITY, None)


def some_owners(chance):
    return [owner(chance.choice(IDS) if k else None, k or "dNummer", chance.choice(["eiendomsrett", "feste", "annet"])) for k in chance.choices(KINDS, k=chance.randrange(4))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    chance = random.Random(11)
    root = str(tmp_path_factory.mktemp("landed"))
    start = datetime(2023, 11, 20)
    events = [
        landed(s, chance.choice([*range(25), None]), chance.choice(["ny", "endret", "endret", "slettet"]), landed_at=start + timedelta(days=s // 2), registered_at=start + timedelta(days=s // 3))
        for s in range(2, 100)
    ]
    classes = ("FysiskPerson", "JuridiskPerson", "AnnenPerson", None)
    rows = {
        "feed_events": events + events[:5],
        "property_state": [state_row(i, some_owners(chance), status=chance.choice(schemas.STATUSES), uuid=f"old-{i}") for i in range(18)],
        "payloads": [{"event_uuid": e["event_uuid"], "fetched_at": e["landed_at"], "payload": payload(1, some_owners(chance), e["event_uuid"])} for e in events if chance.random() < 0.7],
        "register_owners": [register_owner(chance.choice([*range(25), None]), chance.choice([*IDS, None]), chance.choice([17, 18, 19])) for _ in range(90)],
        "register_persons": [person(chance.choice([*IDS, None]), chance.choice(classes)) for _ in range(40)],
    }
    for name, found in rows.items():
        frame(spark, found, schemas.TABLE_SCHEMAS[name]).write.parquet(tb.table_path(root, name))
    return root


def bag(df):
    return Counter(map(tuple, df.collect()))


def full(state, spark, tables):
    return rec.reconcile(state, tb.register_owners(spark, tables), tb.register_persons(spark, tables)).select(*versions.DISCREPANCY)


def test_an_update_equals_a_full_refresh(spark, tables, tmp_path):
    state, root = tb.property_state(spark, tables), str(tmp_path)
    owners, persons = tb.register_owners(spark, tables), tb.register_persons(spark, tables)
    part = lambda table: table.where(F.coalesce(F.col("nr") > "004", F.lit(True)))
    before = versions.publish_discrepancies(spark, state, rec.register_owner_snapshot(part(owners)), rec.register_person_snapshot(part(persons)), root)

    store = SyncStore(spark, str(tmp_path / "store"), state)
    work = sync.ingest_and_enrich_batch(store, tb.feed_events(spark, tables), tb.payloads(spark, tables))
    after = versions.update_discrepancies(spark, store.state(), versions.changed_properties(work), root, *versions.register_snapshots(spark, tables))
    assert bag(after) == bag(full(store.state(), spark, tables)) != bag(before)

    # Nothing has changed since: nothing is compared again, and the next version is the same.
    nothing = spark.createDataFrame([], "entity_id long")
    again = versions.update_discrepancies(spark, store.state(), nothing, root, *versions.register_snapshots(spark, tables))
    assert sinks.read_published(spark, root, "affected_properties").isEmpty() and sinks.read_published(spark, root, "affected_ids").isEmpty()
    assert history.changes(after, again).isEmpty()


def test_replay_by_month(spark, tables):
    rows = {r.month: r for r in versions.replay_by_month(spark, tables).collect()}
    state, events, seen = tb.property_state(spark, tables), tb.feed_events(spark, tables), set()
    before = set(full(state, spark, tables).drop("person_class").collect())
    assert len(rows) == 3
    for month, row in sorted(rows.items()):
        # The same month by hand: a sync of its own over the state that the months before left.
        now = events.where(F.trunc("landed_at", "month") == month)
        fresh = {r.seq for r in now.collect()} - seen
        store = SyncStore(spark, f"{tables}/by-hand-{month}", state)
        sync.ingest_and_enrich_batch(store, now.where(F.col("seq").isin(sorted(fresh))), tb.payloads(spark, tables))
        state, seen = store.state(), seen | fresh
        after = set(full(state, spark, tables).drop("person_class").collect())
        statuses = Counter(r.status for r in state.select("status").collect())
        assert tuple(row)[1:] == (
            len(fresh), statuses[schemas.STATUS_SYNCED], statuses[schemas.STATUS_FAILED], statuses[schemas.STATUS_DELETED],
            len(after), len(after - before), len(before - after),
        )
        assert not statuses[schemas.STATUS_PENDING]
        before = after


class Seen(Exception):
    pass


def test_a_replayed_month_reads_only_the_records_it_may_ask_for(spark, tables, monkeypatch):
    def look(store, landed, payloads):
        raise Seen({r.event_uuid for r in landed.collect()}, Counter(r.event_uuid for r in payloads.collect()))

    monkeypatch.setattr(sync, "ingest_and_enrich_batch", look)
    with pytest.raises(Seen) as first_month:
        versions.replay_by_month(spark, tables)
    asked, records = first_month.value.args
    stored = {r.event_uuid for r in tb.payloads(spark, tables).collect()}
    assert records == Counter(asked & stored) and stored - asked


def test_correcting_the_register(spark, tables):
    state, owners, persons = tb.property_state(spark, tables), tb.register_owners(spark, tables), tb.register_persons(spark, tables)
    register, table = rec.register_owner_snapshot(owners), full(state, spark, tables)
    wanted = table.where("entity_id is null or entity_id % 3 > 0")
    preview = rec.correct_register(register, wanted)
    actions = Counter(r.action for r in preview.collect())
    assert min(actions[a] for a in ("added", "removed", "kept")) > 0 and preview.drop("action").distinct().count() == preview.count()

    corrected = preview.where("action <> 'removed'").drop("action")
    source = rec.comparable_owners(rec.owner_normalize(state))
    left = rec.filter_and_label(rec.symmetric_diff(source, corrected), rec.register_person_snapshot(persons))
    assert bag(left.select(*versions.DISCREPANCY)) == bag(table) - bag(wanted)
    assert {r.action for r in rec.correct_register(corrected, wanted).collect()} == {"kept"}


def test_the_correction_job_leaves_what_the_grace_period_holds_back(spark, tables):
    assert {r.action for r in reconcile.preview_register_correction(spark, tables).collect()} <= {"added", "removed", "kept"}


def test_a_copy_without_owner_ids(spark, tables, monkeypatch):
    written = []
    monkeypatch.setattr(reconcile, "new_run_dir", lambda *_: written.append(f"{tables}/copy-{len(written)}") or written[-1])
    first, second = (reconcile.pseudonymised_copy(spark, tables, secret) for secret in (None, "pseudonym-secret:00"))
    plain = reconcile.reconcile(spark, tables)
    assert bag(first.drop("nr")) == bag(plain.drop("nr")) == bag(second.drop("nr"))
    names = lambda df: {r.nr for r in df.collect() if r.nr is not None}
    assert len(names(first)) == len(names(plain)) and not names(first) & (names(plain) | names(second))

    owners = tb.property_state(spark, written[0]).select(F.explode("payload.eieropplysninger.personidentifikator").alias("p"))
    ids = {v for r in owners.collect() for v in tuple(r.p)[:4] if v is not None} | names(tb.register_owners(spark, written[0])) | names(tb.register_persons(spark, written[0]))
    assert ids and all(len(i) == 66 for i in ids)
    copy, original = (tb.property_state(spark, folder) for folder in (written[0], tables))
    assert bag(copy.selectExpr("entity_id", "payload is null", "size(payload.eieropplysninger)")) == bag(original.selectExpr("entity_id", "payload is null", "size(payload.eieropplysninger)"))


def test_plans_do_not_show_the_secret(spark, capsys):
    spark.conf.set(pseudonyms.REDACTION, pseudonyms.SECRET_TEXT)
    secret = pseudonyms.new_secret()
    spark.createDataFrame([("1",)], "nr string").select(pseudonyms.pseudonym(F.col("nr"), secret)).explain("extended")
    shown = capsys.readouterr().out
    assert "sha2" in shown and secret not in shown and secret[-20:] not in shown

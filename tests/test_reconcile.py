"""Owner reconciliation on small made-up registers, one case per rule."""

from __future__ import annotations

from datetime import timedelta

import pytest

from feedrecon import schemas
from feedrecon.operators import reconcile as rec

from .builders import T0, frame, owner, person, register_owner, state_row

MISSING = schemas.DIFF_MISSING
EXTRA = schemas.DIFF_EXTRA
# Made-up national ids for the tests.
A, B, C = "01010112345", "02020223456", "03030334567"


def run(spark, docs, owners, persons, as_of=T0):
    d = frame(spark, docs, schemas.STATE)
    o = frame(spark, owners, schemas.REGISTER_OWNERS)
    p = frame(spark, persons, schemas.REGISTER_PERSONS)
    table = rec.reconcile(d, o, p)
    return sorted(
        ((r.entity_id, r.nr, r.level_code, r.diff_type, r.person_class) for r in rec.grace_filter(table, d, as_of).collect()),
        key=lambda row: tuple("" if v is None else str(v) for v in row),
    )


def test_match_gives_nothing(spark):
    assert run(spark, [state_row(1, [owner(A)])], [register_owner(1, A)], [person(A)]) == []


def test_missing_owner(spark):
    assert run(spark, [state_row(1, [owner(A)])], [], [person(A)]) == [(1, A, 18, MISSING, "FysiskPerson")]


def test_recent_update_is_hidden(spark):
    docs = [state_row(1, [owner(A)], updated_at=T0)]
    assert run(spark, docs, [], [person(A)]) == []


def test_exactly_one_day_old_is_hidden(spark):
    docs = [state_row(1, [owner(A)], updated_at=T0 - timedelta(days=1))]
    assert run(spark, docs, [], [person(A)]) == []
    older = [state_row(1, [owner(A)], updated_at=T0 - timedelta(days=1, microseconds=1))]
    assert run(spark, older, [], [person(A)]) == [(1, A, 18, MISSING, "FysiskPerson")]


def test_extra_owner(spark):
    got = run(spark, [state_row(1, [owner(A)])], [register_owner(1, A), register_owner(1, B)], [person(A), person(B)])
    assert got == [(1, B, 18, EXTRA, "FysiskPerson")]


def test_serial_id_owner_is_not_compared(spark):
    docs = [state_row(1, [owner(A, kind="loepenummer")])]
    assert run(spark, docs, [], [person(A)]) == []


def test_deleted_document_is_not_compared(spark):
    docs = [state_row(1, [owner(A)], status=schemas.STATUS_DELETED)]
    assert run(spark, docs, [], [person(A)]) == []


def test_deleted_entity_with_register_owners_is_extra(spark):
    docs = [state_row(1, [owner(A)], status=schemas.STATUS_DELETED)]
    assert run(spark, docs, [register_owner(1, A)], [person(A)]) == [(1, A, 18, EXTRA, "FysiskPerson")]


def test_other_person_hides_missing(spark):
    assert run(spark, [state_row(1, [owner(A)])], [], [person(A, schemas.CLASS_OTHER)]) == []


def test_unknown_id_hides_missing(spark):
    assert run(spark, [state_row(1, [owner(A)])], [], []) == []


def test_all_classes_without_document(spark):
    owners = [register_owner(5, A), register_owner(5, B), register_owner(5, C)]
    persons = [person(A, "AnnenPerson"), person(B, "FysiskPerson"), person(C, "JuridiskPerson")]
    assert run(spark, [], owners, persons) == [
        (5, A, 18, EXTRA, "AnnenPerson"),
        (5, B, 18, EXTRA, "FysiskPerson"),
        (5, C, 18, EXTRA, "JuridiskPerson"),
    ]


def test_id_priority_and_empty_string(spark):
    # The national id wins over the organisation number; an empty string is an id.
    docs = [
        state_row(1, [owner(None, foedselsnummer=A, organisasjonsnummer=B)]),
        state_row(2, [owner(None, foedselsnummer="", dNummer=C)]),
    ]
    normalized = rec.owner_normalize(frame(spark, docs, schemas.STATE))
    assert sorted(tuple(r) for r in normalized.collect()) == [(1, A, 18, "foedselsnummer"), (2, "", 18, "foedselsnummer")]


@pytest.mark.parametrize(
    "level,code", [("eiendomsrett", 18), ("feste", 19), ("framfeste1", 20), ("framfeste2", 21), ("framfeste3", 22)]
)
def test_level_codes(spark, level, code):
    normalized = rec.owner_normalize(frame(spark, [state_row(1, [owner(A, level=level)])], schemas.STATE))
    assert [r.level_code for r in normalized.collect()] == [code]


def test_unmapped_levels_and_unknown_holders_are_dropped(spark):
    docs = [
        state_row(
            1,
            [
                owner(A, level="annet"),
                owner(A, level=None),
                owner(A, level="Eiendomsrett"),
                owner(B, unknown=True),
                owner(C, unknown=False),
            ],
        )
    ]
    normalized = rec.owner_normalize(frame(spark, docs, schemas.STATE))
    assert [r.nr for r in normalized.collect()] == [C]


def test_changed_level_is_one_missing_and_one_extra(spark):
    got = run(spark, [state_row(1, [owner(A)])], [register_owner(1, A, code=19)], [person(A)])
    assert got == [(1, A, 18, MISSING, "FysiskPerson"), (1, A, 19, EXTRA, "FysiskPerson")]


def test_register_codes_17_23_and_null(spark):
    owners = [register_owner(1, A, code=17), register_owner(1, B, code=23), register_owner(1, C, code=None)]
    assert run(spark, [], owners, [person(B)]) == [(1, B, 23, EXTRA, "FysiskPerson")]


def test_missing_owner_with_two_classes_gives_two_rows(spark):
    persons = [person(A, "FysiskPerson"), person(A, "AnnenPerson"), person(A, "FysiskPerson")]
    got = run(spark, [state_row(1, [owner(A)])], [], persons)
    assert got == [(1, A, 18, MISSING, "AnnenPerson"), (1, A, 18, MISSING, "FysiskPerson")]


def test_extra_owner_with_null_or_unknown_nr_gets_null_class(spark):
    got = run(spark, [], [register_owner(3, None), register_owner(3, B)], [person(None, "FysiskPerson")])
    assert got == [(3, None, 18, EXTRA, None), (3, B, 18, EXTRA, None)]


def test_null_class_counts_as_a_class_row(spark):
    got = run(spark, [], [register_owner(3, A)], [person(A, None), person(A, "JuridiskPerson")])
    assert got == [(3, A, 18, EXTRA, None), (3, A, 18, EXTRA, "JuridiskPerson")]


def test_pending_document_compares_its_old_record(spark):
    docs = [state_row(1, [owner(A)], status=schemas.STATUS_PENDING)]
    assert run(spark, docs, [], [person(A)]) == [(1, A, 18, MISSING, "FysiskPerson")]


def test_null_nr_rows_compare_equal_in_the_set_difference(spark):
    owners = [register_owner(1, None), register_owner(1, None)]
    register = rec.register_owner_snapshot(frame(spark, owners, schemas.REGISTER_OWNERS))
    assert register.count() == 1
    diff = rec.symmetric_diff(register, register)
    assert diff.count() == 0


def test_symmetric_diff_is_missing_plus_extra(spark):
    docs = [state_row(1, [owner(A), owner(B, level="feste")]), state_row(2, [owner(C)])]
    owners = [register_owner(1, A), register_owner(1, B, code=18), register_owner(4, C)]
    d = frame(spark, docs, schemas.STATE)
    source = rec.comparable_owners(rec.owner_normalize(d))
    register = rec.register_owner_snapshot(frame(spark, owners, schemas.REGISTER_OWNERS))
    both = sorted(tuple(r) for r in rec.symmetric_diff(source, register).collect())
    parts = sorted(
        tuple(r)
        for r in rec.missing_in_register(source, register).unionByName(rec.extra_in_register(source, register)).collect()
    )
    assert both == parts
    assert len(both) == 4

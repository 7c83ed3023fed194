"""Reconciliation against a brute-force Python version of its rules, on random small registers."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedrecon import schemas
from feedrecon.operators import reconcile as rec

from .builders import frame, owner, state_row

# Made-up owner ids for the test, including an empty string and ids that differ only by white space.
NRS = ["A1", "B2", "", " A1", None]
LEVELS = ["eiendomsrett", "feste", "framfeste1", "framfeste2", "framfeste3", "annet", None]
KINDS = list(schemas.ID_PRIORITY)
CLASSES = ["FysiskPerson", "JuridiskPerson", "AnnenPerson", None]
STATUSES = list(schemas.STATUSES)

owners_st = st.lists(
    st.tuples(st.sampled_from(NRS), st.sampled_from(KINDS), st.sampled_from(LEVELS), st.sampled_from([None, True, False])),
    max_size=4,
)
docs_st = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(STATUSES), st.one_of(st.none(), owners_st)), max_size=4, unique_by=lambda d: d[0]
)
register_st = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.sampled_from(NRS), st.sampled_from([None, 17, 18, 19, 22, 23])),
    max_size=8,
)
persons_st = st.lists(st.tuples(st.sampled_from(CLASSES), st.sampled_from(NRS)), max_size=6)


def brute_force(docs, register, persons):
    source = set()
    for entity, status, owners in docs:
        if status == schemas.STATUS_DELETED or owners is None:
            continue
        for nr, kind, level, unknown in owners:
            code = schemas.LEVEL_CODES.get(level)
            if nr is None or code is None or unknown is True or kind == schemas.SERIAL_ID_KIND:
                continue
            source.add((entity, nr, code))
    reg = {(e, nr, code) for e, nr, code in register if code is not None and code >= 18}
    diff = [(*k, schemas.DIFF_MISSING) for k in source - reg] + [(*k, schemas.DIFF_EXTRA) for k in reg - source]
    classes = set(persons)
    out = []
    for entity, nr, code, kind in diff:
        known = any(p_nr == nr and cls is not None and cls != schemas.CLASS_OTHER for cls, p_nr in classes if nr is not None)
        if kind == schemas.DIFF_MISSING and not known:
            continue
        matched = sorted({cls for cls, p_nr in classes if nr is not None and p_nr == nr}, key=str)
        for cls in matched or [None]:
            out.append((entity, nr, code, kind, cls))
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=docs_st, register=register_st, persons=persons_st)
def test_reconcile_matches_brute_force(spark, docs, register, persons):
    doc_rows = []
    for entity, status, owners in docs:
        built = None
        if owners is not None:
            built = []
            for nr, kind, level, unknown in owners:
                built.append(owner(nr, kind=kind, level=level, unknown=unknown))
        doc_rows.append(state_row(entity, built, status=status))
    reg_rows = [
        {"id": Decimal(e) if e is not None else None, "class": None, "eierforholdkodeid": Decimal(c) if c is not None else None, "nr": nr}
        for e, nr, c in register
    ]
    person_rows = [{"class": cls, "nr": nr} for cls, nr in persons]
    got = rec.reconcile(
        frame(spark, doc_rows, schemas.STATE),
        frame(spark, reg_rows, schemas.REGISTER_OWNERS),
        frame(spark, person_rows, schemas.REGISTER_PERSONS),
    )
    assert Counter(tuple(r) for r in got.collect()) == brute_force(docs, register, persons)

"""Owner changes between record versions and the age of discrepancies, on small made-up rows."""

from __future__ import annotations

from datetime import datetime

from feedrecon import schemas
from feedrecon.operators import history
from tests.builders import owner, payload

DAYS = [datetime(2024, 1, d) for d in range(1, 6)]


def test_owner_changes(spark):
    lease = "feste"
    versions = [
        (3, 7, None, DAYS[1], payload(7, [owner("a"), owner("b")])),
        (1, 7, None, DAYS[0], payload(7, [owner("a"), owner("a"), owner(None)])),
        (2, 7, None, DAYS[1], payload(7, None)),
        (4, 7, None, DAYS[2], payload(7, [owner("a", level=lease), owner("b")])),
        (5, 8, None, DAYS[0], payload(8, [owner("a")])),
    ]
    got = history.owner_changes(spark.createDataFrame(versions, schemas.RECORD_VERSIONS)).collect()
    own, leased = schemas.LEVEL_CODES["eiendomsrett"], schemas.LEVEL_CODES[lease]
    assert {tuple(r) for r in got} == {
        (7, 2, DAYS[0], DAYS[1], "a", own, "vanished"),
        (7, 3, DAYS[1], DAYS[1], "a", own, "appeared"),
        (7, 3, DAYS[1], DAYS[1], "b", own, "appeared"),
        (7, 4, DAYS[1], DAYS[2], "a", leased, "level_gained"),
        (7, 4, DAYS[1], DAYS[2], "a", own, "level_lost"),
    } and len(got) == 5


def test_discrepancy_age(spark):
    present = {"lasting": [0, 1, 2, 4], "back": [0, 2, 4], "closed": [0, 1, 2], None: [4, 4]}
    rows = [(DAYS[d], 1, nr, 18, "x", str(i)) for nr, days in present.items() for i, d in enumerate(days)]
    got = history.discrepancy_age(spark.createDataFrame(rows, schemas.DISCREPANCY_VERSIONS)).collect()
    # No refresh ran on the fourth day, so the third and the fifth follow each other.
    assert {(r.nr, r.refreshes, r.open_since) for r in got} == {("lasting", 4, DAYS[0]), ("back", 2, DAYS[2]), (None, 1, DAYS[4])}

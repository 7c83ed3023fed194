"""Small made-up rows for tests: events, state rows with owner records, register rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from feedrecon import schemas

T0 = datetime(2024, 1, 10, 12, 0, 0)


def owner(nr=None, kind="foedselsnummer", level="eiendomsrett", unknown=None, **ids):
    person = {name: None for name in schemas.ID_PRIORITY}
    if nr is not None:
        person[kind] = nr
    person.update(ids)
    person["ukjentRettighetshaver"] = unknown
    return {
        "personidentifikator": person,
        "erTinglyst": True,
        "eierforhold": {
            "tinglysing": {"overdragelsesdato": None, "tinglysningsdato": None, "omsetningstype": "kjøp"},
            "eierandel": {"teller": 1, "nevner": 1},
            "eiernivaa": level,
        },
    }


def payload(entity_id, owners, event_uuid="u", buildings=None):
    return {
        "identifikator": {"skatteetatensEiendomsidentifikator": 1, "matrikkelUnikIdentifikator": entity_id},
        "hendelsesidentifikator": event_uuid,
        "rettighetshaverMangler": False,
        "eiendomsopplysninger": {
            "matrikkelnummer": {
                "kommunenummer": "0301",
                "gaardsnummer": 1,
                "bruksnummer": 2,
                "festenummer": 0,
                "seksjonsnummer": 0,
            },
            "bygning": buildings,
        },
        "formuesopplysninger": {"formuestype": "x"},
        "eieropplysninger": owners,
    }


def event(seq, entity_id, event_type="ny", uuid=None, registered_at=None, municipality="0301", source_id=1):
    return {
        "seq": seq,
        "event_uuid": uuid if uuid is not None else (f"uuid-{seq}" if seq is not None else None),
        "source_id": source_id,
        "entity_id": entity_id,
        "registered_at": registered_at or (T0 + timedelta(minutes=seq or 0)),
        "event_type": event_type,
        "municipality": municipality,
    }


def landed(seq, entity_id, event_type="ny", landed_at=None, **kw):
    row = event(seq, entity_id, event_type, **kw)
    row["landed_at"] = landed_at or (row["registered_at"] + timedelta(seconds=5))
    return row


def state_row(entity_id, owners=None, status=schemas.STATUS_SYNCED, updated_at=None, seq=1, comment=None, uuid=None):
    ev = event(seq, entity_id, uuid=uuid)
    rec = payload(entity_id, owners, ev["event_uuid"]) if owners is not None else None
    return {
        "entity_id": entity_id,
        "event": ev,
        "payload": rec,
        "status": status,
        "comment": comment,
        "updated_at": updated_at or (T0 - timedelta(days=2)),
    }


def register_owner(entity_id, nr, code=18, cls="FysiskPerson"):
    return {
        "id": Decimal(entity_id) if entity_id is not None else None,
        "class": cls,
        "eierforholdkodeid": Decimal(code) if code is not None else None,
        "nr": nr,
    }


def person(nr, cls="FysiskPerson"):
    return {"class": cls, "nr": nr}


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)

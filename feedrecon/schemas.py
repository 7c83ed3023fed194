"""Explicit schemas and stored values of the property-ownership sync.

Every table is read with one of these schemas, so nothing is inferred and a
changed upstream file fails loudly instead of silently changing types.
Stored values (event types, statuses, level names) keep the source
register's Norwegian spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types of the change feed: new, changed, deleted.
EVENT_NEW = "ny"
EVENT_CHANGED = "endret"
EVENT_DELETED = "slettet"

# Sync statuses of a property's state row: pending, synced, failed, deleted.
STATUS_PENDING = "KREVER_SYNKRONISERING"
STATUS_SYNCED = "SYNKRONISERT"
STATUS_FAILED = "FEIL"
STATUS_DELETED = "SLETTET"
STATUSES = (STATUS_PENDING, STATUS_SYNCED, STATUS_FAILED, STATUS_DELETED)

# Error texts stored in the comment of a failed fetch.
ERROR_MISSING_EVENT_ID = "Mangler hendelseId"
ERROR_UNKNOWN = "Ukjent feil"

# Label for an event with no type in counts and listings.
UNKNOWN_TYPE = "ukjent"

# Discrepancy directions: owner in the records but not the register, and the reverse.
DIFF_MISSING = "missing_in_matrikkelenhet_eiere"
DIFF_EXTRA = "extra_in_matrikkelenhet_eiere"

# Person class the register uses for parties that are neither natural nor legal persons.
CLASS_OTHER = "AnnenPerson"

# Owner id fields in priority order; the first non-null one identifies the owner.
ID_PRIORITY = ("foedselsnummer", "dNummer", "organisasjonsnummer", "loepenummer")
# The serial-number id kind, which the external register never stores.
SERIAL_ID_KIND = "loepenummer"

# Ownership level names and the register's numeric level codes.
LEVEL_CODES = {
    "eiendomsrett": 18,
    "feste": 19,
    "framfeste1": 20,
    "framfeste2": 21,
    "framfeste3": 22,
}
MIN_REGISTER_LEVEL = 18

EVENT_FIELDS = (
    "seq",
    "event_uuid",
    "source_id",
    "entity_id",
    "registered_at",
    "event_type",
    "municipality",
)

EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("municipality", T.StringType()),
    ]
)

LANDED_EVENT = T.StructType(EVENT.fields + [T.StructField("landed_at", T.TimestampNTZType())])

UNIT = T.StructType(
    [
        T.StructField("bruksenhetsnummer", T.StringType()),
        T.StructField("matrikkelUnikIdentifikator", T.LongType()),
    ]
)

BUILDING = T.StructType(
    [
        T.StructField("bygningsnummer", T.StringType()),
        T.StructField("matrikkelUnikIdentifikator", T.LongType()),
        T.StructField("bruksenheter", T.ArrayType(UNIT)),
    ]
)

OWNER = T.StructType(
    [
        T.StructField(
            "personidentifikator",
            T.StructType(
                [
                    T.StructField("foedselsnummer", T.StringType()),
                    T.StructField("dNummer", T.StringType()),
                    T.StructField("organisasjonsnummer", T.StringType()),
                    T.StructField("loepenummer", T.StringType()),
                    T.StructField("ukjentRettighetshaver", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("erTinglyst", T.BooleanType()),
        T.StructField(
            "eierforhold",
            T.StructType(
                [
                    T.StructField(
                        "tinglysing",
                        T.StructType(
                            [
                                T.StructField("overdragelsesdato", T.DateType()),
                                T.StructField("tinglysningsdato", T.DateType()),
                                T.StructField("omsetningstype", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "eierandel",
                        T.StructType(
                            [
                                T.StructField("teller", T.LongType()),
                                T.StructField("nevner", T.LongType()),
                            ]
                        ),
                    ),
                    T.StructField("eiernivaa", T.StringType()),
                ]
            ),
        ),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField(
            "identifikator",
            T.StructType(
                [
                    T.StructField("skatteetatensEiendomsidentifikator", T.LongType()),
                    T.StructField("matrikkelUnikIdentifikator", T.LongType()),
                ]
            ),
        ),
        T.StructField("hendelsesidentifikator", T.StringType()),
        T.StructField("rettighetshaverMangler", T.BooleanType()),
        T.StructField(
            "eiendomsopplysninger",
            T.StructType(
                [
                    T.StructField(
                        "matrikkelnummer",
                        T.StructType(
                            [
                                T.StructField("kommunenummer", T.StringType()),
                                T.StructField("gaardsnummer", T.LongType()),
                                T.StructField("bruksnummer", T.LongType()),
                                T.StructField("festenummer", T.LongType()),
                                T.StructField("seksjonsnummer", T.LongType()),
                            ]
                        ),
                    ),
                    T.StructField("bygning", T.ArrayType(BUILDING)),
                ]
            ),
        ),
        T.StructField(
            "formuesopplysninger",
            T.StructType([T.StructField("formuestype", T.StringType())]),
        ),
        T.StructField("eieropplysninger", T.ArrayType(OWNER)),
    ]
)

STATE = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("event", EVENT),
        T.StructField("payload", PAYLOAD),
        T.StructField("status", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("event_uuid", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", PAYLOAD),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("after_seq", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FETCH_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("api", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("exception", T.StringType()),
        T.StructField("elapsed_ms", T.DoubleType()),
        T.StructField("response_body", T.StringType()),
    ]
)

REGISTER_OWNERS = T.StructType(
    [
        T.StructField("id", T.DecimalType(19, 0)),
        T.StructField("class", T.StringType()),
        T.StructField("eierforholdkodeid", T.DecimalType(5, 0)),
        T.StructField("nr", T.StringType()),
    ]
)

REGISTER_PERSONS = T.StructType(
    [
        T.StructField("class", T.StringType()),
        T.StructField("nr", T.StringType()),
    ]
)

FEED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("fraSekvensnummer", T.StringType()),
        T.StructField("antall", T.StringType()),
        T.StructField("dato", T.StringType()),
        T.StructField("hendelseidentifikator", T.StringType()),
    ]
)

RECORD_VERSIONS = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("event_uuid", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", STATE["payload"].dataType),
    ]
)

DISCREPANCY_VERSIONS = T.StructType(
    [
        T.StructField("refreshed_at", T.TimestampNTZType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("nr", T.StringType()),
        T.StructField("level_code", T.IntegerType()),
        T.StructField("diff_type", T.StringType()),
        T.StructField("person_class", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_events": LANDED_EVENT,
    "feed_pages": FEED_PAGES,
    "property_state": STATE,
    "payloads": PAYLOADS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "register_owners": REGISTER_OWNERS,
    "register_persons": REGISTER_PERSONS,
    "feed_requests": FEED_REQUESTS,
    "record_versions": RECORD_VERSIONS,
    "discrepancy_versions": DISCREPANCY_VERSIONS,
}

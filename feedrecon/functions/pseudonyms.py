"""Pseudonyms for owner ids: equal ids get equal ones, and without the secret none can be worked out from an id."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon import schemas

# Plans and event logs show a literal's text; this setting hides secrets by their prefix.
REDACTION = "spark.sql.redaction.string.regex"
SECRET_TEXT = "pseudonym-secret:[0-9a-f]+"


def new_secret() -> str:
    """A random secret; whoever keeps it can tell which pseudonym an id has."""
    return f"pseudonym-secret:{secrets.token_hex(32)}"


def pseudonym(owner_id: Column, secret: str) -> Column:
    """A keyed SHA-256 of the id, exact in case, white space and leading zeros; null stays null.

    The hash is taken twice, each time behind the secret, so that a pseudonym cannot be carried on to longer ids.
    """
    inner = F.sha2(F.concat(F.lit(secret), owner_id), 256)
    return F.concat(F.lit("p-"), F.sha2(F.concat(F.lit(secret), inner), 256))


def pseudonymise_owners(owners: Column, secret: str) -> Column:
    """A record's list of owners with every id field replaced."""

    def replaced(owner: Column) -> Column:
        person = owner["personidentifikator"]
        for name in schemas.ID_PRIORITY:
            person = person.withField(name, pseudonym(owner["personidentifikator"][name], secret))
        return owner.withField("personidentifikator", person)

    return F.transform(owners, replaced)

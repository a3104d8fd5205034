"""Member identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import col


def email_hash(email: str | Column = "email_address") -> Column:
    """Lower-case hex MD5 of the lower-cased e-mail: the service's member hash."""
    return F.md5(F.encode(F.lower(col(email)), "UTF-8"))


def member_hash(member_id: str | Column = "member_id",
                email: str | Column = "email_address") -> Column:
    """The member's id when the service gave one, else the hash computed from its e-mail."""
    return F.coalesce(col(member_id), email_hash(email))

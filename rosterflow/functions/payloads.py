"""JSON bodies and paths of the service operations, built as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import col
from rosterflow.schemas import TAGS


def _text(c: str | Column) -> Column:
    # Every uploaded value is a string; a missing one is sent as "".
    return F.coalesce(col(c).cast("string"), F.lit(""))


def merge_fields_json(tags: Sequence[str] = TAGS, values: dict | None = None) -> Column:
    """JSON object of the merge fields in tag order, every value a string, NULL as ""."""
    values = values or {}
    return F.to_json(F.struct(*[_text(values.get(t, t)).alias(t) for t in tags]))


def member_body_json(tags: Sequence[str] = TAGS, values: dict | None = None) -> Column:
    """The nested member as the JSON body of a create-member request."""
    values = values or {}
    merge = F.struct(*[_text(values.get(t, t)).alias(t) for t in tags])
    return F.to_json(F.struct(
        _text(values.get("email_address", "email_address")).alias("email_address"),
        _text(values.get("status", "status")).alias("status"),
        merge.alias("merge_fields"),
    ))


def members_path(list_id: str | Column = "list_id") -> Column:
    return F.concat(F.lit("/lists/"), col(list_id), F.lit("/members"))


def delete_member_path(list_id: str | Column, member_hash: str | Column) -> Column:
    return F.concat(F.lit("/lists/"), col(list_id), F.lit("/members/"), col(member_hash),
                    F.lit("/actions/delete-permanent"))


def segment_members_path(list_id: str | Column, segment_id: str | Column) -> Column:
    return F.concat(F.lit("/lists/"), col(list_id), F.lit("/segments/"),
                    col(segment_id).cast("string"), F.lit("/members"))

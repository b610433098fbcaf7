"""Expressions that read one nested tracker page (a struct shaped like schemas.PAGE_DDL)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solvelog.constants import CREATED_TIME_RE, REQUIRED_COLUMNS, TAG_SEPARATOR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def property_value(props: Column | str, name: str, kind: str = "select") -> Column:
    """Value of a `select`, `status` (their `name`) or `url` property; null when any level is missing."""
    p = _c(props)[name]
    if kind == "url":
        return p["url"]
    return p[kind]["name"]


def first_title(props: Column | str) -> Column:
    """Text of the first title fragment. Later fragments are ignored; an empty list gives null."""
    return F.get(_c(props)["Questions"]["title"], 0)["text"]["content"]


def tag_names(props: Column | str) -> Column:
    """Non-null names of the Company multi-select, in order; an empty array when missing."""
    names = F.transform(_c(props)["Company"]["multi_select"], lambda t: t["name"])
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def join_tags(tags: Column | str) -> Column:
    """Tag names joined with ' | '; '' when there are none."""
    return F.concat_ws(TAG_SEPARATOR, _c(tags))


def parse_created(text: Column | str) -> Column:
    """Creation time as UTC wall clock (timestamp_ntz).

    Only the exact shape yyyy-MM-ddTHH:mm:ss.f{1,6}Z on a real calendar date parses; anything
    else (no fraction, seven digits, an offset, February 30) gives null.
    """
    t = _c(text)
    shaped = t.rlike(CREATED_TIME_RE)
    return F.when(shaped, F.substring(t, 1, F.length(t) - 1).try_cast("timestamp_ntz"))


def id_or_empty(page_id: Column | str) -> Column:
    return F.coalesce(_c(page_id), F.lit(""))


def page_key(page_id: Column | str = "page_id", page_url: Column | str = "page_url") -> Column:
    """Identity of a page: its id, or its url when the id is ''."""
    return F.when(_c(page_id) == F.lit(""), _c(page_url)).otherwise(_c(page_id))


def reject_reason() -> Column:
    """Name of the first required staging column that is null; null for a valid row."""
    return F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]
    )


def is_valid() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond

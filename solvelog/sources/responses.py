"""Decoding of landed API response lines.

Each body is parsed once, into a VARIANT value, and everything else is read out of that value. Each
page stays a value of its own, so that a bad page can be rejected alone and keep its JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _with_body(lines: DataFrame) -> DataFrame:
    """Adds _body: the JSON values in the body's text, as one array; null if it isn't JSON.

    The brackets make text before or after an object an error, or a second value. An object may
    repeat a key; the last of its values counts."""
    session = lines.sparkSession
    before = session.conf.get(REPEATED_KEYS, None)
    session.conf.set(REPEATED_KEYS, "true")
    try:
        return lines.withColumn("_body", F.expr("try_parse_json(concat('[', body, ']'))"))
    finally:
        session.conf.unset(REPEATED_KEYS) if before is None else session.conf.set(REPEATED_KEYS, before)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Adds parses_object, has_results, results (an array of pages), has_more, next_cursor.

    parses_object: the body is a JSON object and nothing else (error bodies are; empty or truncated
    ones are not). has_results: it is one with an array `results`.
    """

    def field(path: str, kind: str) -> Column:
        return F.try_variant_get(F.col("_body"), path, kind)

    one_object = F.schema_of_variant(field("$[0]", "variant")).startswith("OBJECT") & field("$[1]", "variant").isNull()
    more = field("$[0].has_more", "string")
    found = F.struct(
        F.coalesce(one_object, F.lit(False)).alias("parses_object"),
        field("$[0].results", "array<variant>").alias("results"),
        F.when(more == "true", True).when(more == "false", False).alias("has_more"),
        field("$[0].next_cursor", "string").alias("next_cursor"),
    )
    # As generated columns, these can be filtered on without parsing the body again for each filter.
    decoded = _with_body(lines).select(*lines.columns, F.inline(F.array(found)))
    for name in ("results", "has_more", "next_cursor"):
        decoded = decoded.withColumn(name, F.when(F.col("parses_object"), F.col(name)))
    return decoded.withColumn("has_results", F.col("results").isNotNull())


def page_columns(page: str = "page") -> list[Column]:
    """The columns of a tracker page (schemas.PAGE_DDL) from its JSON value; what is missing or of
    another kind is null."""

    def text(path: str) -> Column:
        return F.try_variant_get(F.col(page), f"$.{path}", "string")

    def choice(name: str, kind: str = "select") -> Column:
        return F.struct(F.struct(text(f"properties.{name}.{kind}.name").alias("name")).alias(kind)).alias(name)

    title = F.struct(F.struct(text("properties.Questions.title[0].text.content").alias("content")).alias("text"))
    tags = F.try_variant_get(F.col(page), "$.properties.Company.multi_select", "array<variant>")
    names = F.transform(tags, lambda tag: F.struct(F.try_variant_get(tag, "$.name", "string").alias("name")))
    properties = F.struct(
        F.struct(F.array(title).alias("title")).alias("Questions"),
        choice("Difficulty"),
        choice("Platform"),
        F.struct(names.alias("multi_select")).alias("Company"),
        choice("question_type"),
        F.struct(text("properties.question_link.url").alias("url")).alias("question_link"),
        choice("Status", "status"),
    )
    parent = F.struct(text("parent.type").alias("type"), text("parent.database_id").alias("database_id"))
    return [
        text("id").alias("id"),
        text("created_time").alias("created_time"),
        text("last_edited_time").alias("last_edited_time"),
        parent.alias("parent"),
        properties.alias("properties"),
        text("url").alias("url"),
    ]


def response_pages(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per element of `results` (0-based `position`), repeats kept, with the page's columns.
    Lines without a results array give no rows."""
    return decoded.select(*keep, F.posexplode("results").alias("position", "page")).select(
        *keep, F.col("position").cast("int").alias("position"), *page_columns()
    )

"""Fixed schemas. Input JSON is always read through these, never inferred."""

from pyspark.sql import types as T

# A tracker page as the API returns it. Unknown keys in the JSON are ignored.
PAGE_PROPERTIES_DDL = (
    "Questions struct<title: array<struct<text: struct<content: string>>>>, "
    "Difficulty struct<`select`: struct<name: string>>, "
    "Platform struct<`select`: struct<name: string>>, "
    "Company struct<multi_select: array<struct<name: string>>>, "
    "question_type struct<`select`: struct<name: string>>, "
    "question_link struct<url: string>, "
    "Status struct<status: struct<name: string>>"
)
PAGE_DDL = (
    "id string, created_time string, last_edited_time string, "
    "parent struct<type: string, database_id: string>, "
    f"properties struct<{PAGE_PROPERTIES_DDL}>, url string"
)

# One landed response line.
RESPONSE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("database_id", T.StringType()),
        T.StructField("start_cursor", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STAGING_COLUMNS = (
    "page_id",
    "question_title",
    "difficulty",
    "created_at",
    "platform",
    "company",
    "question_type",
    "question_link",
    "question_status",
    "page_url",
    "created_date",
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.StringType()),
        T.StructField("question_title", T.StringType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("platform", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("question_type", T.StringType()),
        T.StructField("question_link", T.StringType()),
        T.StructField("question_status", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)

FACT_COLUMNS = ("question_title", "difficulty", "created_at", "platform", "company")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("question_title", T.StringType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("platform", T.StringType()),
        T.StructField("company", T.ArrayType(T.StringType())),
    ]
)


def totals_schema(key: str) -> T.StructType:
    """Schema of a running-totals table keyed by `key`."""
    return T.StructType(
        [T.StructField(key, T.StringType()), T.StructField("question_solved", T.LongType())]
    )

"""Values that define the data model's conventions."""

# Separator used to join company tag names into the staging table's text column.
TAG_SEPARATOR = " | "
# The same separator as a regular expression, for splitting the text back into tags.
TAG_SEPARATOR_RE = r" \| "

# Placeholder tag that means "no company"; hidden when totals are read.
PLACEHOLDER_TAG = "N/A"

# Reporting cutoff: counts keep rows whose calendar date is strictly after this day.
REPORT_CUTOFF = "2021-01-01"
# High-water mark of an empty staging table: the first load reads everything after it.
EMPTY_HIGH_WATER_MARK = "1990-01-01"
# Seed row of the reporting high-water-mark table.
MAX_DATE_SEED = "2022-01-01"

# Creation times are accepted only in this exact shape: four-digit year, two-digit month, day,
# hour, minute and second, a dot, one to six fraction digits and a literal Z (UTC) at the very end.
CREATED_TIME_RE = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\z"

# Reject reason of a landed response line whose body is not a JSON object with results.
MALFORMED_RESPONSE = "malformed_response"

# Columns checked for validity, in the order that decides a page's reject reason.
REQUIRED_COLUMNS = (
    "question_title",
    "difficulty",
    "created_at",
    "platform",
    "question_type",
    "question_status",
    "page_url",
)

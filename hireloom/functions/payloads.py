"""Parse the JSON bodies of landed API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import with_pushdown_barrier

# Counts are read as variant, the only type that distinguishes a missing field from a JSON null.
PROFILE_SCHEMA = (
    "struct<login string, name string, bio string, public_repos variant, followers variant, "
    "following variant, created_at string, location string, company string>"
)
REPO_PAGE_SCHEMA = (
    "array<struct<name string, fork boolean, description string, language string, "
    "stargazers_count variant, forks_count variant, open_issues_count variant, size variant, "
    "created_at string, updated_at string, pushed_at string>>"
)
LANGUAGES_SCHEMA = "map<string, bigint>"

# Pruned schemas for jobs that only need to identify the user or repositories in a response.
LOGIN_SCHEMA = "struct<login string>"
REPO_NAMES_SCHEMA = "array<struct<name string, fork boolean>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_parsed_body(responses: DataFrame, body_schema: str) -> DataFrame:
    """Add a parsed ``body`` column that is null unless ``payload`` is exactly one valid JSON value.

    On its own, ``from_json`` ignores anything after the first value and partially parses truncated
    input. Wrapping the payload in an envelope detects both cases, because truncated or trailing
    content prevents the final ``closed`` field from being parsed.
    """
    wrapped = F.concat(F.lit('{"values":['), "payload", F.lit('],"closed":true}'))
    schema = f"values array<{body_schema}>, closed boolean, fault string"
    parsed = responses.withColumn(
        "_envelope",
        with_pushdown_barrier(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
    )
    envelope = F.col("_envelope")
    is_valid = (
        envelope["closed"]
        & envelope["fault"].isNull()
        & (F.size(envelope["values"]) == 1)
    )
    body = F.when(is_valid, F.get(envelope["values"], 0))
    return parsed.withColumn("body", body).drop("_envelope")


def parse_count_field(field: str) -> Column:
    """Cast a variant count to bigint. A missing field becomes 0 and a JSON null stays null."""
    return F.when(F.isnull(field), 0).otherwise(F.col(field).try_cast("bigint"))

"""Parse and deduplicate raw responses from the directory's paginated user listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    forall,
    lit,
    max_by,
    schema_of_variant,
    struct,
    transform,
    when,
)

from fallow.functions.strict_json import with_json_object

# `active` is a variant because a missing flag means active, while an explicit null does not.
PAGE_SCHEMA = """
    totalResults bigint, startIndex bigint, itemsPerPage bigint,
    Resources array<struct<id: string, userName: string, active: variant>>"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response into a `readable` flag, its reported total and its `accounts` (id, user_name, active)."""
    resources = array_compact("page.Resources")
    has_valid_flags = coalesce(forall(resources, _has_boolean_flag), lit(True))
    return with_json_object(pages, "body", PAGE_SCHEMA, into="page").select(
        "page_id",
        "listing_id",
        "start_index",
        (col("page").isNotNull() & has_valid_flags).alias("readable"),
        col("page.totalResults").alias("reported_total"),
        transform(resources, _parse_account).alias("accounts"),
    )


def deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest readable response per listing and start index, with null content if there is none."""
    page_struct = struct("page_id", "reported_total", "accounts")
    latest_readable = max_by(page_struct, when(col("readable"), col("page_id")))
    return (
        parsed.groupBy("listing_id", "start_index")
        .agg(latest_readable.alias("page"))
        .select("listing_id", "start_index", "page.*")
    )


def get_unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the responses with a truncated or malformed body."""
    return parsed.filter(~col("readable")).select(
        "page_id", "listing_id", "start_index"
    )


def _has_boolean_flag(entry: Column) -> Column:
    return entry["active"].isNull() | schema_of_variant(entry["active"]).isin(
        "BOOLEAN", "VOID"
    )


def _parse_account(entry: Column) -> Column:
    is_active = entry["active"].isNull() | entry["active"].try_cast(
        "boolean"
    ).eqNullSafe(True)
    return struct(
        entry["id"].alias("id"),
        coalesce(entry["userName"], lit("")).alias("user_name"),
        is_active.alias("active"),
    )

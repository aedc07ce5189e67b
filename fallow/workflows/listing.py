"""Ingest the directory's paginated user listing into a table, fetching pages in parallel Spark tasks."""

from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fallow.sources.directory import (
    DirectoryClient,
    count_page_accounts,
    call_directory,
    parse_total_results,
)
from fallow.sources.tables import SCHEMAS
from fallow.storage.warehouse import Warehouse

PAGES = "user_pages"


def land_pages(
    connect: Callable[[], DirectoryClient],
    output: Warehouse,
    page_size: int = 100,
    fetchers: int = 8,
) -> DataFrame:
    """Overwrite the raw pages table with a fresh listing, and return it.

    An initial request gets the total count. The index ranges are then distributed across `fetchers` tasks, which
    request the remainder of any partial page. The last task continues until a page has no accounts. Responses are
    stored unmodified, so that a listing truncated by an error is detected when the totals are reconciled.
    """
    total = parse_total_results(connect().list_users(1, 1))
    if total is None:
        raise ConnectionError("the directory did not report how many accounts it holds")
    last_page_start = (max(ceil(total / page_size), 1) - 1) * page_size + 1

    def fetch_pages(directory: DirectoryClient, page: dict) -> Iterator[dict]:
        start_index = page["id"]
        end_index = page["id"] + page_size
        is_last = page["id"] == last_page_start
        while is_last or start_index < end_index:
            body = (
                directory.list_users(
                    start_index, page_size if is_last else end_index - start_index
                )
                or ""
            )
            yield {
                "page_id": start_index,
                "listing_id": 1,
                "start_index": start_index,
                "body": body,
            }
            if not (account_count := count_page_accounts(body)):
                return
            start_index += account_count

    page_starts = output.spark.range(
        1, last_page_start + 1, page_size, numPartitions=fetchers
    )
    return output.overwrite(
        PAGES, call_directory(page_starts, connect, fetch_pages, SCHEMAS["user_pages"])
    )


def require_complete_listing(totals: DataFrame) -> None:
    """Raise unless every listing reaches its reported total. A listing that grew during the fetch is accepted."""
    if incomplete := totals.filter(
        ~(col("accounts") >= col("reported_total")).eqNullSafe(True)
    ).first():
        raise ConnectionError(
            f"the listing holds {incomplete.accounts} of {incomplete.reported_total} accounts"
        )

"""A minimal SCIM 2.0 client for the directory service, and helpers for calling it from Spark tasks."""

import json
import time
from base64 import b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from pathlib import Path
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallow.storage.shipping import ship_library

# HTTP status code and response body. Both are None if no response was received.
ApiResponse = tuple[int | None, str | None]

_RETRYABLE_STATUSES = (None, 429, 502, 503, 504)
_TIMEOUT_SECONDS = 30


class DirectoryClient(Protocol):
    """The directory service interface used by jobs. Methods return None if no response was received."""

    def list_users(self, start_index: int, count: int) -> str | None:
        """Return the response body for one page of users. `start_index` is 1-based."""

    def fetch_user(self, user_id: str) -> str | None:
        """Return the response body for a single user."""

    def patch_user(self, user_id: str, payload: str) -> int | None:
        """Send a partial update and return the HTTP status code."""


def send_over_http(request: Request) -> ApiResponse:
    """Send a request with urllib. This is the default transport."""
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass
class ScimDirectoryClient:
    """Client for a SCIM 2.0 `Users` endpoint (RFC 7644), authenticated with OAuth client credentials (RFC 6749).

    Refreshes expired tokens and retries throttled requests and transient failures with exponential
    backoff. Retries are safe because requests are idempotent: they set state rather than toggle it.
    The client secret is read from a file mounted on each node, so it is never serialized with a task.
    """

    users_url: str
    token_url: str
    client_id: str
    client_secret_file: str
    scope: str | None = None
    attempts: int = 5
    first_pause_seconds: float = 1.0
    transport: Callable[[Request], ApiResponse] = send_over_http
    _token: str | None = field(default=None, init=False, repr=False)

    def list_users(self, start_index: int, count: int) -> str | None:
        query = urlencode(
            {
                "startIndex": start_index,
                "count": count,
                "attributes": "id,userName,active",
            }
        )
        return self._call("GET", f"{self.users_url}?{query}")[1]

    def fetch_user(self, user_id: str) -> str | None:
        return self._call("GET", self._url_of(user_id))[1]

    def patch_user(self, user_id: str, payload: str) -> int | None:
        return self._call("PATCH", self._url_of(user_id), payload.encode())[0]

    def _url_of(self, user_id: str) -> str:
        return f"{self.users_url}/{quote(user_id, safe='')}"

    def _call(self, method: str, url: str, content: bytes | None = None) -> ApiResponse:
        request = Request(
            url, content, {"Content-Type": "application/scim+json"}, method=method
        )
        self._token = self._token or self._new_token()
        status, body = self._send(request, f"Bearer {self._token}")
        if status == HTTPStatus.UNAUTHORIZED:
            self._token = self._new_token()
            status, body = self._send(request, f"Bearer {self._token}")
        return status, body

    def _new_token(self) -> str:
        form = {"grant_type": "client_credentials"} | (
            {"scope": self.scope} if self.scope else {}
        )
        secret = Path(self.client_secret_file).read_text(encoding="utf-8").strip()
        credentials = b64encode(f"{self.client_id}:{secret}".encode()).decode()
        status, body = self._send(
            Request(self.token_url, urlencode(form).encode()), f"Basic {credentials}"
        )
        token = _get_json_field(body, "access_token", str)
        if token is None:
            raise ConnectionError(
                f"{self.token_url} gave no access token (status {status})"
            )
        return token

    def _send(self, request: Request, authorization: str) -> ApiResponse:
        request.add_unredirected_header("Authorization", authorization)
        status, body = self.transport(request)
        for retry in range(self.attempts - 1):
            if status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            status, body = self.transport(request)
        return status, body


def parse_active_flag(body: str | None) -> bool | None:
    """Return the `active` flag from a user response, or None if it is missing or invalid."""
    return _get_json_field(body, "active", bool)


def parse_total_results(body: str | None) -> int | None:
    """Return `totalResults` from a page response, or None if it is missing or invalid."""
    return _get_json_field(body, "totalResults", int)


def count_page_accounts(body: str | None) -> int:
    """Return the number of accounts in a page response."""
    return len(_get_json_field(body, "Resources", list) or ())


def call_directory(
    requests: DataFrame,
    client_factory: Callable[[], DirectoryClient],
    handler: Callable[[DirectoryClient, dict], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `handler` to each request and return the rows it yields, using one client per task.

    Every Spark action on the result repeats the API calls, so write it to a table once and read from there.
    """
    ship_library(requests.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            results = [
                row for request in batch.to_pylist() for row in handler(client, request)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return requests.mapInArrow(process_partition, schema)


def _get_json_field(body: str | None, name: str, kind: type):
    try:
        value = json.loads(body or "")[name]
    except (ValueError, TypeError, KeyError):
        return None
    return value if isinstance(value, kind) else None

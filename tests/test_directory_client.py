"""Tests for the SCIM client using stubbed responses. All URLs, secrets and tokens are fictitious."""

import io
import json
import pickle
from base64 import b64encode
from urllib.error import HTTPError
from urllib.request import Request

import pytest

from fallow.functions.scim import build_patch_payload
from fallow.sources import directory
from fallow.sources.directory import (
    ScimDirectoryClient,
    send_over_http,
    parse_active_flag,
)


def make_token_response(token: str) -> tuple[int, str]:
    return 200, json.dumps({"access_token": token})


class FakeTransport:
    """A transport that returns the given responses in order and records each request."""

    def __init__(self, *responses) -> None:
        self.answers, self.requests = list(responses), []

    def __call__(self, request):
        self.requests.append(request)
        return self.answers.pop(0)


@pytest.fixture
def client(tmp_path):
    def make_client(transport: FakeTransport) -> ScimDirectoryClient:
        (tmp_path / "secret").write_text("made-up-secret\n")
        urls = "https://d.invalid/Users", "https://d.invalid/token"
        options = {
            "scope": "users",
            "attempts": 3,
            "first_pause_seconds": 0,
            "transport": transport,
        }
        return ScimDirectoryClient(*urls, "robot", str(tmp_path / "secret"), **options)

    return make_client


def test_reuses_token_for_patch_and_fetch(client):
    transport = FakeTransport(
        make_token_response("t1"), (200, ""), (200, '{"active": false}')
    )
    scim_client = client(transport)
    assert scim_client.patch_user("7/8", build_patch_payload(False)) == 200
    assert parse_active_flag(scim_client.fetch_user("7/8")) is False

    token_request, patch_request, get_request = transport.requests
    assert token_request.data == b"grant_type=client_credentials&scope=users"
    assert (
        token_request.get_header("Authorization")
        == f"Basic {b64encode(b'robot:made-up-secret').decode()}"
    )
    assert (patch_request.get_method(), patch_request.full_url) == (
        "PATCH",
        "https://d.invalid/Users/7%2F8",
    )
    assert json.loads(patch_request.data)["Operations"] == [
        {"op": "replace", "path": "active", "value": [{"value": "false"}]}
    ]
    assert (get_request.get_method(), get_request.get_header("Authorization")) == (
        "GET",
        "Bearer t1",
    )


def test_refreshes_expired_token(client):
    transport = FakeTransport(
        make_token_response("t1"), (401, ""), make_token_response("t2"), (200, "{}")
    )
    assert client(transport).list_users(101, 100) == "{}"
    assert transport.requests[-1].get_header("Authorization") == "Bearer t2"
    assert "startIndex=101&count=100" in transport.requests[-1].full_url


@pytest.mark.parametrize(
    ("answers", "status"),
    [([429, None, 200], 200), ([503, 503, 503], 503), ([404], 404)],
    ids=["passing trouble", "lasting trouble", "refusal"],
)
def test_retries_only_transient_errors(client, answers, status):
    transport = FakeTransport(
        make_token_response("t1"), *((status_code, "") for status_code in answers)
    )
    assert client(transport).patch_user("7", "{}") == status
    assert transport.answers == []


def test_retries_unavailable_token_endpoint(client):
    assert (
        client(
            FakeTransport((503, ""), make_token_response("t1"), (200, "{}"))
        ).fetch_user("7")
        == "{}"
    )


def test_rejected_credentials_raise_connection_error(client):
    with pytest.raises(ConnectionError, match="no access token"):
        client(FakeTransport((403, "no"))).fetch_user("7")


def test_pickled_client_excludes_secret(client):
    assert b"made-up-secret" not in pickle.dumps(client(FakeTransport()))


@pytest.mark.parametrize(
    "body",
    [None, "", "[]", '{"active": "false"}', '{"active": null}', '{"active": fal'],
)
def test_parse_active_flag_returns_none_for_invalid_body(body):
    assert parse_active_flag(body) is None


@pytest.mark.parametrize(
    ("trouble", "answer"),
    [
        (HTTPError("", 429, "", {}, io.BytesIO(b"slow down")), (429, "slow down")),
        (TimeoutError(), (None, None)),
    ],
    ids=["refusal", "silence"],
)
def test_transport_converts_exceptions_to_responses(monkeypatch, trouble, answer):
    def failing_urlopen(*_args, **_kwargs):
        raise trouble

    monkeypatch.setattr(directory, "urlopen", failing_urlopen)
    assert send_over_http(Request("https://d.invalid/Users")) == answer

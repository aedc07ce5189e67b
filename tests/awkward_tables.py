"""Random tables that target the rules' edge cases: ties, nulls, duplicates, cycles and skew from one hot actor.

All data, including the deliberately malformed JSON, is synthetic.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from fallow.policy import LOGIN_ACTIONS
from tests.support import parse_utc, delivered, make_audit_event, write_tables

USER_EMAILS = [
    f"{stem}{i}@x.test" for stem in ("ann", "øle", "bo.b") for i in range(24)
]
EDGE_CASE_NAMES = [
    "",
    "robot",
    "robot-2",
    "@",
    "a@b@y.test",
    " ann1@x.test",
    "ann2@x.test ",
    "an3@x.test",
    "😀le4@x.test",
]
HOT_ACTOR = "relay@x.test"
BOUNDARY_DAYS = (
    "2023-07-02 2023-10-01 2024-01-01 2024-02-21 2024-03-02 2024-03-03 2024-03-22 2024-03-25 2024-04-01 2024-04-02 "
    "2024-04-15 2024-04-16 2024-05-02 2024-06-01 2024-06-24 2024-06-30 2024-07-01"
).split()
BOUNDARY_OFFSETS = [
    *(timedelta(microseconds=offset) for offset in (0, -1, 1)),
    *(timedelta(minutes=offset) for offset in (-30, 30)),
]
OTHER_ACTIONS = [
    "passkeyLogin",
    "Login",
    "oidcTokenAuthorization",
    "logout",
    "it's odd",
]
TARGETED_ACTIONS = ["add", "createUser", "delete", "deactivateUser"]
NUM_ACCOUNTS = 110


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Generate all input tables from `seed` and write them to `output_dir`."""
    rng = _RandomDataGenerator(seed)
    audit_events = _generate_audit_log(rng)
    users = [(str(i), rng.name(), rng.flag()) for i in range(NUM_ACCOUNTS)]
    return write_tables(
        output_dir,
        audit_log=audit_events,
        audit_delivery=_generate_delivery_lines(rng, audit_events),
        user_export=users,
        user_pages=_generate_pages(rng, users),
        roster_snapshots=_generate_snapshots(rng, users),
        safelist=[
            (rng.name(), rng.choice(["integration", "break_glass", None]))
            for _ in range(30)
        ],
        patch_calls=_generate_api_calls(rng, users),
        hr_records=_generate_employments(rng),
        account_groups=_generate_groups(rng),
        inactivity_policies=[
            ("usual", 90, 100, list(LOGIN_ACTIONS), ["add", "createUser"]),
            (
                "repeats",
                29,
                30,
                ["login", None, "login", "it's odd", "nowhere", "Ünseen"],
                ["add", "login"],
            ),
            ("for ever", 0, 2**31 - 1, ["Login"], ["delete"]),
            ("equal", 90, 90, ["login"], ["add"]),
            ("only null", 90, 100, [None], ["add"]),
            ("blank", None, None, None, None),
        ],
    )


class _RandomDataGenerator(Random):
    def name(self) -> str | None:
        name = self.choice(
            USER_EMAILS if self.random() < 0.8 else [*EDGE_CASE_NAMES, HOT_ACTOR, None]
        )
        if self.random() < 0.03:
            name = f"robot-{self.randrange(40)}"
        return name.upper() if name and self.random() < 0.2 else name

    def flag(self) -> bool | None:
        return self.choices([True, False, None], [8, 2, 1])[0]

    def instant(self):
        if self.random() < 0.6:
            return (
                parse_utc(self.choice(BOUNDARY_DAYS))
                + self.choice(BOUNDARY_OFFSETS)
                + self.choice(BOUNDARY_OFFSETS)
            )
        return parse_utc("2023-07-02") + timedelta(days=365 * self.random() ** 2)

    def or_none(self, value, probability: float = 0.1):
        return None if self.random() < probability else value

    def or_corrupt(self, text: str, probability: float = 0.1) -> str:
        if self.random() >= probability:
            return text
        return self.choice(
            [
                text[: len(text) // 2],
                "",
                f"[{text}]",
                f"{text} x",
                text + text,
                f"{text}]",
                "null",
            ]
        )


def _generate_audit_log(rng: _RandomDataGenerator) -> list[dict]:
    events = []
    for _ in range(1_300):
        event_time = rng.instant()
        actor = HOT_ACTOR if rng.random() < 0.35 else rng.name()
        action = rng.choice([*LOGIN_ACTIONS, *OTHER_ACTIONS, *TARGETED_ACTIONS])
        request_params = (
            {"targetUserName": rng.name()}
            if action in TARGETED_ACTIONS
            else {"path": None}
        )
        if rng.random() < 0.07:
            action = "updateUser"
            request_params = {"targetUserName": rng.name(), "newUserName": rng.name()}
        status = rng.choices([200, 401, 403, None], [14, 3, 3, 1])[0]
        event = make_audit_event(
            event_time,
            action,
            event_id=f"{rng.getrandbits(48):x}",
            event_date=event_time.date()
            + timedelta(days=rng.choices([0, 1, -1, 120, -120], [30, 2, 2, 1, 1])[0]),
            service_name=rng.choices(["accounts", "apps"], [9, 1])[0],
            workspace_id=rng.choices(["0", "7", "00", None], [6, 3, 1, 1])[0],
            request_params=rng.or_none(request_params, 0.03),
            user_identity=rng.or_none({"email": actor}, 0.03),
            response=rng.or_none({"status_code": status, "error_message": None}, 0.03),
            source_ip_address=rng.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", None]),
            ingested_at=event_time
            + timedelta(days=rng.choices([0, 1, 40], [8, 1, 1])[0])
            + rng.choice(BOUNDARY_OFFSETS),
        )
        events += [event] * rng.choices([1, 2, 4], [16, 3, 1])[0]
    rng.shuffle(events)
    return events


def _generate_delivery_lines(
    rng: _RandomDataGenerator, audit_events: list[dict]
) -> list[tuple]:
    invalid_overrides = [
        {"eventId": 7},
        {"eventId": None},
        {"timestamp": "1700000000000"},
        {"timestamp": 1.5},
        {"actionName": ["login"]},
        {"workspaceId": "0"},
        {"userIdentity": "ann1@x.test"},
        {"userIdentity": {"email": False}},
        {"requestParams": {"depth": 3}},
        {"response": {"statusCode": "200"}},
    ]
    lines = []
    for line_id in rng.sample(range(10_000), 400):
        event = rng.choice(audit_events)
        if rng.random() < 0.7:
            event = event | {"event_id": f"d{rng.randrange(200)}"}
        if rng.random() < 0.5:
            event = event | {
                "event_time": parse_utc(rng.choice(["2023-01-05", *BOUNDARY_DAYS]))
                + rng.choice(BOUNDARY_OFFSETS)
            }
        line = delivered(
            event,
            **(
                rng.choice(invalid_overrides)
                if rng.random() < 0.15
                else {"extra": {"a": [1]}}
            ),
        )
        lines.append(
            (line_id, f"day/part-{rng.randrange(6)}.json", rng.or_corrupt(line))
        )
    return lines


def _generate_pages(rng: _RandomDataGenerator, users: list[tuple]) -> list[tuple]:
    def generate_resource() -> dict | None:
        fields = zip(("id", "userName", "active"), rng.choice(users))
        return rng.or_none(
            {name: value for name, value in fields if rng.random() < 0.9}, 0.05
        )

    edge_case_resources = [
        [{"id": 5}],
        [{"active": "true"}],
        [{"userName": {}}],
        ["ann"],
        {"id": "5"},
        None,
        [],
    ]
    pages = []
    for page_id in rng.sample(range(1_000), 60):
        resources = (
            rng.choice(edge_case_resources)
            if rng.random() < 0.2
            else [generate_resource() for _ in range(rng.randrange(1, 6))]
        )
        page = {
            "totalResults": rng.or_none(rng.randrange(6)),
            "Resources": resources,
            "unknown": [1],
        }
        body = json.dumps(
            page if rng.random() < 0.9 else {"status": "429"},
            indent=rng.choice([None, 1]),
        )
        pages.append(
            (
                page_id,
                rng.randrange(18),
                rng.choice([1, 101]),
                rng.or_corrupt(body, 0.2),
            )
        )
    return pages


def _generate_snapshots(rng: _RandomDataGenerator, users: list[tuple]) -> list[tuple]:
    snapshot_dates = [
        date(2024, 1, 15),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 5, 31),
        date(2024, 6, 20),
    ]
    return [
        (
            snapshot_date,
            user_id,
            *((name, active) if rng.random() < 0.8 else (rng.name(), rng.flag())),
        )
        for snapshot_date in snapshot_dates
        for user_id, name, active in [*users, ("gone", "gone@x.test", True)]
        if rng.random() < 0.85
    ]


def _generate_api_calls(rng: _RandomDataGenerator, users: list[tuple]) -> list[tuple]:
    responses = ['{"active":false}'] * 6 + [
        '{"id":1,"active":true}',
        '{"active":"false"}',
        '{"a":{"active":false}}',
    ]
    calls = []
    for call_id in rng.sample(range(10_000), 300):
        user_id, name, _ = (
            (rng.choice("123"), HOT_ACTOR, True)
            if rng.random() < 0.3
            else rng.choice(users)
        )
        response = rng.choice(responses)
        readback = rng.or_none(rng.or_corrupt(response))
        called_at = (
            rng.instant()
            if rng.random() < 0.7
            else parse_utc("2024-06-30") + rng.choice(BOUNDARY_OFFSETS)
        )
        status = rng.choice([200, 500, None])
        calls.append(
            (
                call_id,
                called_at,
                user_id,
                rng.or_none(name),
                rng.random() < 0.2,
                status,
                readback,
            )
        )
    return calls


def _generate_employments(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            employee_id,
            rng.name(),
            rng.or_none(rng.instant().date(), 0.2),
            rng.or_none(rng.instant().date(), 0.3),
            rng.choice(["Sales", "SALES", "Łab", "", None]),
            rng.or_none(
                (
                    employee_id + 1
                    if rng.random() < 0.8
                    else employee_id + rng.randrange(-4, 3)
                ),
                0.03,
            ),
        )
        for employee_id in range(140)
    ]


def _generate_groups(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_members(group_id: int) -> list[dict | None]:
        users = [
            (str(rng.randrange(NUM_ACCOUNTS + 5)), "User")
            for _ in range(rng.choice([0, 2, 3, 12]))
        ]
        nested_groups = [
            (str(group_id + offset), "Group")
            for offset in rng.choice([[], [1], [1], [1], [1, 1, 2], [0], [-3, 1]])
        ]
        members = [*users, *nested_groups, (None, "User"), ("1", None), ("2", "user")]
        return [
            rng.or_none({"member_id": member_id, "member_type": member_type}, 0.03)
            for member_id, member_type in members
        ]

    roles = [
        None,
        [],
        [],
        [],
        [None],
        ["admin"],
        ["admin", "Admin", "admin"],
        ["viewer", None],
    ]
    return [
        (
            str(group_id),
            "team",
            rng.choice(roles),
            rng.or_none(generate_members(group_id)),
        )
        for group_id in range(30)
    ]

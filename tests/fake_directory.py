"""A made-up directory service whose state is a folder, so that every task sees the same accounts."""

import json
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4


@dataclass(frozen=True)
class FakeDirectory:
    """Accounts start active. Those in `stubborn` answer a request with 200 and stay as they are.

    The request for `breaks_on` arrives, and then `breaks_with` is raised. The page at `lost_page` gets no answer.
    """

    folder: Path
    stubborn: tuple[str, ...] = ()
    listed: int = 0
    reported: int | None = None
    most_per_page: int = 100
    lost_page: int | None = None
    breaks_on: str | None = None
    breaks_with: type[BaseException] = TimeoutError

    def __call__(self) -> "FakeDirectory":
        return self

    def list_users(self, start_index: int, count: int) -> str | None:
        if start_index == self.lost_page:
            return None
        numbers = range(
            start_index,
            min(start_index + min(count, self.most_per_page), self.listed + 1),
        )
        accounts = [
            {"id": str(number), "userName": f"User{number}@x.test"}
            for number in numbers
        ]
        return json.dumps(
            {"totalResults": self.reported or self.listed, "Resources": accounts}
        )

    def fetch_user(self, user_id: str) -> str:
        state = self.folder / f"{user_id}.state"
        return json.dumps(
            {"id": user_id, "active": not state.exists() or state.read_text() == "true"}
        )

    def patch_user(self, user_id: str, payload: str) -> int:
        (self.folder / f"{user_id}.{uuid4().hex}.request").touch()
        if user_id == self.breaks_on:
            raise self.breaks_with("the line broke")
        if user_id not in self.stubborn:
            self.set_state(
                user_id, json.loads(payload)["Operations"][0]["value"][0]["value"]
            )
        return 200

    def set_state(self, user_id: str, active: str) -> None:
        (self.folder / f"{user_id}.state").write_text(active)

    def requests(self) -> list[str]:
        """The account of every request received so far."""
        return sorted(
            path.name.partition(".")[0] for path in self.folder.glob("*.request")
        )

"""An in-memory stand-in for the paged tracker API, made up for the tests: pages are generated
from a count and a time range, and requests are counted in a shared file."""

from __future__ import annotations

import datetime as dt
import os


def made_up_pages(database_id: str, n: int, start: str = "2024-01-01T00:00:00.000Z") -> list[dict]:
    t0 = dt.datetime.fromisoformat(start.replace("Z", ""))
    pages = []
    for i in range(n):
        created = (t0 + dt.timedelta(minutes=7 * i)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        pages.append(
            {
                "object": "page",
                "id": f"{database_id}-{i}",
                "created_time": created,
                "last_edited_time": created,
                "parent": {"type": "database_id", "database_id": database_id},
                "properties": {
                    "Questions": {"title": [{"text": {"content": f"Question {i}"}}]},
                    "Difficulty": {"select": {"name": "Easy"}},
                    "Platform": {"select": {"name": "site"}},
                    "Company": {"multi_select": [{"name": "Acme"}]},
                    "question_type": {"select": {"name": "SQL"}},
                    "question_link": {"url": None},
                    "Status": {"status": {"name": "Solved"}},
                },
                "url": f"https://example.com/{database_id}/{i}",
            }
        )
    return pages


class FakeApi:
    def __init__(self, counts: dict, log: str, fail_every: int = 0, always_fail: bool = False):
        self.pages = {db: made_up_pages(db, n) for db, n in counts.items()}
        self.log = log
        self.fail_every = fail_every
        self.always_fail = always_fail
        self.calls = 0

    def query(self, database_id, created_after, created_until, start_cursor, page_size):
        self.calls += 1
        with open(os.path.join(self.log, f"{os.getpid()}-{id(self)}"), "a") as f:
            f.write("x\n")
        if self.always_fail or (self.fail_every and self.calls % self.fail_every == 1):
            return 503, {"object": "error", "status": 503}
        rows = [p for p in self.pages[database_id] if created_after < p["created_time"] <= created_until]
        offset = int(start_cursor or 0)
        more = offset + page_size < len(rows)
        return 200, {
            "object": "list",
            "results": rows[offset : offset + page_size],
            "has_more": more,
            "next_cursor": str(offset + page_size) if more else None,
        }

"""Small synthetic test tables in which most rows are edge cases or deliberately corrupted.

IDs, titles, dates and fetch times have low cardinality, so collisions, ties, reverts and
duplicates are common. Schedule 7 is a hot key that accounts for about a third of both feeds.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import ABSENT, parse_utc, drop_absent_fields

SCHEDULE_IDS = [-3, 0, 2**62, *range(1, 25)]
MEMBER_IDS = [-1, 0, 2**62, *range(1, 13)]
TITLES = [
    "Gala",
    "Gala",
    "Gala",
    "GALA",
    " gala\t",
    "Ga  la",
    "Ga la",
    "",
    " ",
    None,
    "None",
    '"Quoted", \\',
    "a]],[b",
    "100%s `x`",
    "two\nlines",
    "Éclair ♥ 🎭",
    "～",
    "null",
]
NAMES = ["Ada", "Ada", "Ada", "ada ", None, "", 'Bo "B",', "Zoë"]
VALID_DATES = [
    "2025-03-05T17:00:00.000Z",
    "2025-03-06T00:00:00+07:00",
    "2025-03-05T17:00:00",
    "2025-04-01T00:00:00+07:00",
    "2025-03-09T02:30:00",
    "2025-05-20",
    "2024-01-01",
    "2023-12-31T23:59:59.999999Z",
    "2025-03-05T17:00:00.5Z",
    "2025-02-28T20:00:00-23:30",
]
INVALID_DATES = [
    None,
    "",
    "TBA",
    "2025-02-30",
    "0000-01-01",
    "2025-03-05T24:00:00",
    "2025-03-05 17:00:00",
    "2025-03-05T17:00",
    "2025-03-05\n",
    "2025-03-05Z",
    "2025-03-05T17:00:00.1234567Z",
    "2025-3-5",
]
STORED_DATES = [
    "2025-03-05T17:00",
    "2025-03-05T17:00",
    "2025-03-06T17:00",
    "2025-04-05T17:00",
    "2025-05-06T01:00",
    "2024-01-01",
    "2023-12-31T23:59:59.5",
    "2024-01-31T17:00",
    "2024-02-29T17:00:00.25",
    "1969-12-31T17:00:00.5",
    "2024-11-03T08:30",
]
WRONG_TYPES = [ABSENT, None, "7", 7, 7.0, True, [], {}, 2**63]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    listings, details = generator.landed_feed()
    return {
        "listing_responses": generator.with_copies(listings),
        "detail_responses": generator.with_copies(details),
        "detail_records": generator.with_copies(
            [generator.record(n) for n in range(-5, 300)]
        ),
        "shows": generator.shows(),
        "members": [
            (m, generator.choice(NAMES), generator.member_type())
            for m in MEMBER_IDS[:-3]
        ],
        "show_members": generator.with_copies(generator.links()),
        "schedule_files": generator.schedule_files(),
        "member_files": generator.member_files(),
    }


class _EdgeCaseGenerator(Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [self.choice(rows)] * 20
        self.shuffle(rows)
        return rows

    def schedule_id(self) -> int:
        return 7 if self.random() < 0.3 else self.choice(SCHEDULE_IDS)

    def title(self) -> str | None:
        return self.choice(["Gala", self.choice(TITLES)])

    def date_text(self) -> str | None:
        return self.mostly(
            self.choice(VALID_DATES[: self.choice([3, None])]), *INVALID_DATES
        )

    def member_type(self) -> str | None:
        return self.mostly("CORE", "GUEST", None)

    def fetched_at(self, day_offset: int):
        return parse_utc("2025-02-20") + timedelta(
            days=day_offset, hours=self.choice([0, 0, 6, 23])
        )

    def cast(self) -> list[int]:
        member_ids = self.choice(
            [[1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 1], [1, 2, 3, 4, 6], [], [7, 8, 0]]
        )
        return self.mostly(
            member_ids, [1, 2, 3, 4, 5, 6], self.choices(MEMBER_IDS, k=9)
        )

    def text(self, document) -> str:
        body = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
        )
        return self.mostly(
            body, body[:-1], body + "}", body + ",1", f"[{body}]", "", "null"
        )

    def shows(self) -> list[tuple]:
        def make_show(schedule_id: int) -> tuple:
            code = self.mostly(f"C{schedule_id}", None, "", "C1", "C2")
            date = self.mostly(parse_utc(self.choice(STORED_DATES)), None)
            event_type = self.choice(["SHOW", "SHOW", "EVENT", "EVENT", None, "event"])
            return schedule_id, code, self.title(), date, event_type

        return [
            make_show(schedule_id)
            for schedule_id in [*SCHEDULE_IDS[:-8], *range(100, 160)]
        ]

    def links(self) -> list[tuple]:
        schedule_ids = [*SCHEDULE_IDS[:-4], *range(100, 163)]
        null_key_rows = [(None, 1), (None, None), (None, None), (1, None), (24, None)]
        return [
            (s, member_id) for s in schedule_ids for member_id in self.cast()
        ] + null_key_rows

    def record(self, index: int) -> tuple:
        schedule_id = self.schedule_id()
        schedule_type = self.choice(["SHOW", "SHOW", "EVENT"])
        ids = [self.mostly(schedule_id, None), self.mostly(None, 3)]
        members = [
            (m, self.mostly("Ada", *NAMES), self.member_type()) for m in self.cast()
        ]
        return (
            index * 3,
            self.mostly(index // 20, 0),
            self.fetched_at(index // 4 + self.mostly(0, -9, 9)),
            schedule_type,
            *(ids if schedule_type == "EVENT" else ids[::-1]),
            self.mostly(f"C{schedule_id}", None, "", f"C{schedule_id + 1}"),
            self.title(),
            self.date_text(),
            self.choice([True, True, False, None]),
            self.mostly(members, None, [*members, None], [(None, "Ada", "CORE")]),
        )

    def payload(self, schedule_id: int, schedule_type: str) -> dict:
        def make_member(member_id: int):
            fields = {
                "member_id": member_id,
                "name": self.choice(NAMES),
                "type": "CORE",
            }
            if self.random() < 0.03:
                fields[self.choice(list(fields))] = self.choice(WRONG_TYPES)
            return (
                drop_absent_fields(fields)
                if self.random() < 0.995
                else self.choice([None, 5])
            )

        fields = {
            "event_id" if schedule_type == "EVENT" else "theater_show_id": schedule_id,
            "code": self.mostly(f"C{schedule_id}", "", "other"),
            "title": self.title(),
            "date": self.date_text(),
            "is_in_theater": self.mostly(True, False, "true", 1),
            "members": [make_member(member_id) for member_id in self.cast()],
            "extra": self.mostly(ABSENT, {"title": "nested", "members": None}, 1.5),
        }
        if self.random() < 0.3:
            fields[self.choice(list(fields))] = self.choice(WRONG_TYPES)
        return drop_absent_fields(fields)

    def landed_feed(self) -> tuple[list, list]:
        listings, details = [], {}
        for run_id in range(-2, 50):
            site = self.choice([1, 1, 2])
            fetched_at = self.fetched_at(run_id)
            for month in self.mostly([2 + run_id // 20], [12, 2], [3]):
                for schedule_type, endpoint in (
                    ("SHOW", "theater-shows"),
                    ("EVENT", "events"),
                ):
                    ids = [self.schedule_id() for _ in range(self.randrange(7))]
                    codes = (
                        self.mostly(f"C{i}", "", f"C{i} ", *WRONG_TYPES) for i in ids
                    )
                    entries = (
                        drop_absent_fields({"reference_code": code}) for code in codes
                    )
                    items = [self.mostly(entry, "C1") for entry in entries]
                    body = self.text(
                        drop_absent_fields({"data": self.mostly(items, *WRONG_TYPES)})
                    )
                    status = self.mostly(200, 203, 429, 500)
                    listings.append(
                        (
                            run_id,
                            2025,
                            month,
                            schedule_type,
                            site,
                            fetched_at,
                            status,
                            body or None,
                        )
                    )
                    for i in self.mostly(ids, ids[1:], [*ids, 99]):
                        data = self.mostly(self.payload(i, schedule_type), *WRONG_TYPES)
                        body = self.text(drop_absent_fields({"data": data})) or None
                        delay = timedelta(
                            seconds=self.mostly(2, 0, -1, 3600, 3600.000001)
                        )
                        status = self.mostly(200, 399, 400, 429)
                        details[run_id, endpoint, f"C{i}"] = (
                            fetched_at + delay,
                            status,
                            body,
                        )
        return listings, [key + values for key, values in details.items()]

    def published(self, path: str, document) -> tuple:
        return (
            path,
            parse_utc("2024-04-01") + timedelta(days=self.randrange(2)),
            self.text(document),
        )

    def schedule_files(self) -> list[tuple]:
        def make_schedule_entry() -> list:
            schedule_id = self.choice([self.schedule_id(), self.randrange(100, 200)])
            epoch = int(parse_utc(self.choice(STORED_DATES)).timestamp())
            code = self.mostly(f"C{schedule_id}", None)
            type_flag = self.choice("ES")
            values = [schedule_id, code, self.title(), epoch, type_flag, self.cast()]
            if self.random() < 0.3:
                values[self.randrange(6)] = self.choice(
                    [*WRONG_TYPES[1:], ["1"], [None], [1.0]]
                )
            return self.mostly(values, values[1:], [*values, 0], None, {}, "x")

        filenames = ["2023-12.json", "2024-01.json", "2024-02.json", "2025-03.json"]
        invalid_paths = [
            "2024-13.json",
            "x2024-01.json",
            "2024-01.json.bak",
            "2024-01.json/index",
        ]
        paths = [
            f"t{site}/api/schedules/{name}" for site in range(5) for name in filenames
        ]
        return [
            self.published(
                path,
                {
                    "schedules": self.mostly(
                        [make_schedule_entry() for _ in range(self.randrange(25))],
                        None,
                        [],
                    )
                },
            )
            for path in [*paths, *invalid_paths, "2024-11.json"]
        ]

    def member_files(self) -> list[tuple]:
        def make_member_lookup() -> dict:
            keys = [*map(str, MEMBER_IDS), "07", "+7", " 7", "7.0", "x", str(2**63)]
            return {
                k: self.mostly(self.choice(NAMES), 5, [], {})
                for k in self.sample(keys, 15)
            }

        paths = [
            "api/members/members.json",
            "api/members.json",
            "old/api/members/members.json",
        ]
        return [
            self.published(f"t{s}/{path}", make_member_lookup())
            for s in range(4)
            for path in paths
        ]

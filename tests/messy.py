"""Generate small, seeded tables of synthetic edge-case data.

Timestamps cluster around query thresholds and span a daylight-saving transition. The data is skewed
toward one caller and one number, any optional value may be null, and many bodies are malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.builders import make_response

FIRST_DAY = date(2024, 2, 26)
N_DAYS = 36

NUMBERS = {"100": 1, "0100": 1, "200": 2, "300": -3, "400": 4}
QUEUES = {
    "01": ("english", 1),
    "1": ("french", 1),
    "11": ("ai", 1),
    "12": ("ai", 1),
    "21": ("english", 2),
    "51": ("ai", 5),
    "silent": ("french", 2),
}
CALLERS = ["Ada"] * 5 + ["ada", "Ada ", "Zoë", "Zoë", "\U0001f600", "", "Anonymous"]
LABELS = ["english"] * 3 + ["french", "ai", "ai", "English", "unknown", None]
MEASURES = ["calls_offered", "calls_handled", "abandoned_calls"]
MEASURES += ["abandoned_rate", "average_talk_time", "average_handle_time"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>oops</html>",
    '{"data": [',
    "7",
    "null",
    '{"data": []} <br>',
]
CLOCK_TIMES = [
    time(0),
    time(2, 30),
    time(8),
    time(9, 14, 58),
    time(17),
    time(23, 59, 58),
]
BOUNDARY_SECONDS = [0, 5, 20, 1800, 3600, 86400, 7 * 86400]


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.last_id = 0

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def day(self) -> date:
        return FIRST_DAY + timedelta(
            days=self.pick(13, 13, self.random.randrange(N_DAYS))
        )

    def moment(self) -> datetime:
        return datetime.combine(self.day(), self.pick(*CLOCK_TIMES)) + self.step(
            0, 1, 3
        )

    def step(self, *seconds: float) -> timedelta:
        return timedelta(
            seconds=self.pick(*seconds), microseconds=self.pick(0, 0, 0, 1, -1)
        )

    def tables(self) -> dict[str, list[dict]]:
        landed_days = [
            FIRST_DAY + timedelta(days=n) for n in (12, 13, 14, 20, 35, 36, 37, 39)
        ]
        requests = [
            (queue, day)
            for queue in ("01", "1", "11", "21", "99")
            for day in landed_days
        ]
        return {
            "tracked_numbers": [
                {"to_id": n, "centre_id": c} for n, c in NUMBERS.items()
            ],
            "tracked_queues": [
                {"queue_id": queue, "queue_label": label, "centre_id": centre}
                for queue, (label, centre) in QUEUES.items()
            ],
            "raw_cdrs": self.calls(700),
            "raw_queue_stats": self.unique(
                self.stats_row, 500, "date_start", "date_end"
            ),
            "raw_queue_splits": self.unique(
                self.split_row, 400, "interval_ts", "period_type"
            ),
            "queue_config": self.unique(self.directory_row, 9),
            "validation_days": [self.ledger_row(n) for n in range(-9, N_DAYS + 9, 2)],
            "trust_state": [{"id": self.pick(1, 2), "state": "approved"}],
            "cdr_pages": self.with_copies(
                [p for d in landed_days for p in self.fetches(d)]
            ),
            "stats_responses": self.answers(requests, self.stats_body),
            "split_responses": self.answers(
                requests, lambda: self.listing(self.split_record)
            ),
            "queue_lists": self.with_copies(
                [
                    self.deliver(self.listing(self.queue_record), account_id=1)
                    for _ in range(25)
                ]
            ),
        }

    def calls(self, n_calls: int) -> list[dict]:
        calls = []
        start = self.moment()
        end = self.moment()
        caller = "Ada"
        for n in range(n_calls):
            if self.random.random() < 0.35:
                start, caller = self.moment(), self.pick(*CALLERS)
            else:
                start = self.pick(start, end) + self.step(
                    *BOUNDARY_SECONDS[:4], self.pick(*BOUNDARY_SECONDS), -5, 0
                )
            answer = self.pick(
                None, start + self.step(0, 1.5, 20, -2), start + self.step(20, 21)
            )
            end = start + self.step(
                0, 0.25, 3, 60, 61, -4, self.pick(600, 600, 2 * 86400)
            )
            nullable_fields = {
                "to_id": self.pick(
                    "100", "100", "100", "0100", "200", "300", "+1 00", "9", ""
                ),
                "start_time": start,
                "answer_time": answer,
                "end_time": end,
                "duration": self.pick(0, 0, 0, 34, 35, 41, -7, 900),
                "caller_name": caller,
                "user_extension": self.pick(
                    "7", "07", "", f"x{self.random.randrange(150)}"
                ),
                "ingested_at": start + self.step(-86400, 0, 86400, 86400, 9 * 86400),
                "ingestion_batch": f"daily-{self.pick(start.date(), self.day())}",
            }
            cdr_id = self.pick("c", "C", "ｃ", "\U0001d41c") + str(n)
            calls.append(
                {"cdr_id": cdr_id}
                | {k: self.maybe(v) for k, v in nullable_fields.items()}
            )
        return calls

    def unique(self, make_row, n_rows: int, *key_columns: str) -> list[dict]:
        rows = [make_row() for _ in range(n_rows)]
        return list(
            {
                (row["queue_id"], *map(row.get, key_columns)): row for row in rows
            }.values()
        )

    def of_queue(self) -> dict:
        queue_id = self.pick("01", "01", "01", "1", "11", "12", "21", "51", "99")
        return {"queue_id": queue_id, "queue_label": self.pick(*LABELS)}

    def stats_row(self) -> dict:
        date_start = FIRST_DAY + timedelta(days=self.random.randrange(N_DAYS))
        date_end = date_start + timedelta(days=self.pick(0, 0, 0, 0, 1, 1, 2, 400, -1))
        measures = {
            name: self.maybe(self.pick(0, 0, 0, 1, 2, -1, 2**31 - 1))
            for name in MEASURES
        }
        measures["abandoned_rate"] = self.pick(
            0.0, 0.5, 0.501, 50.0, float("nan"), None
        )
        return (
            self.of_queue()
            | {"date_start": date_start, "date_end": date_end}
            | measures
        )

    def split_row(self) -> dict:
        return self.of_queue() | {
            "interval_ts": self.moment().replace(microsecond=0),
            "volume": self.pick(None, 0, 1, 2, 9, -1),
            "period_type": self.pick("day", "day", "day", "hour", "Day"),
        }

    def description(self):
        return self.pick(
            "Main English", "FRENCH desk", "Français", "english", "x", "", None
        )

    def directory_row(self) -> dict:
        return self.of_queue() | {"description": self.description()}

    def ledger_row(self, day_offset: int) -> dict:
        return {
            "call_date": FIRST_DAY + timedelta(days=day_offset),
            "invariant_pass": self.pick(True, False, None),
            "drift_pct": self.pick(1.5, None),
            "drift_status": self.pick("clean", "failed", "review_required", None),
            "evidence": self.pick("stale", None),
            "tech_signoff_at": self.pick(self.moment(), self.moment(), None),
            "ops_signoff_at": self.pick(self.moment(), self.moment(), None),
            "final_decision": self.pick("pass", "fail", None),
        }

    def deliver(self, body, **columns) -> dict:
        self.last_id += 1
        return make_response(self.last_id, body, **columns) | {
            "fetched_at": self.moment()
        }

    def with_copies(self, responses: list[dict]) -> list[dict]:
        return responses + self.random.sample(responses, len(responses) // 5)

    def some_of(self, fields: dict, fraction: float = 0.85):
        """Return a random subset of ``fields``, or occasionally a non-object JSON value."""
        if self.random.random() < 0.06:
            return self.pick(None, "redacted", 3, [])
        return {
            name: value
            for name, value in fields.items()
            if self.random.random() < fraction
        }

    def amount(self):
        invalid = self.pick("n/a", "", True, 2**32, [1], {})
        return (
            invalid
            if self.random.random() < 0.04
            else self.pick(0, 4, "5", 2.5, 3.5, "6.5", None)
        )

    def spelled_time(self):
        if self.random.random() < 0.08:
            return self.pick(None, None, None, "", "total", 20240310)
        timestamp = self.moment()
        formatted = timestamp.isoformat(self.pick("T", " ")) + self.pick(
            "", "Z", "-04:00"
        )
        return self.pick(formatted, formatted, timestamp.date().isoformat())

    def call_record(self, target_date: date):
        number = self.pick("100", 100, "0100", "200", None)
        fields = {
            "id": self.maybe(
                self.pick(f"c{self.random.randrange(90)}", self.random.randrange(30))
            ),
            "to": self.pick({"id": number}, {"id": number}, {}, "trunk", None),
            "to_id": self.pick("200", 300, None),
            "start_time": self.pick(f"{target_date}T02:30:00", self.spelled_time()),
            "answer_time": self.pick(None, self.spelled_time()),
            "end_time": self.spelled_time(),
            "duration": self.amount(),
            "caller_name": self.pick(
                *CALLERS, None, 12, self.pick("x", "x", 1.5, False)
            ),
            "user": self.pick("07", 7, None),
            "a.b": self.pick({"deep": [1]}, [], 1e3),
        }
        return self.some_of(fields, self.pick(0, *[0.9] * 30))

    def fetches(self, target_date: date) -> list[dict]:
        """Generate pages for two accounts, with retries, stale pages and some incomplete fetches."""
        pages = []
        for account_id in (1, 2):
            last_page = self.pick(1, 2, 3)
            for page_no in range(self.pick(0, 1), last_page + self.pick(1, 2)):
                request = {
                    "account_id": account_id,
                    "target_date": target_date,
                    "page_no": page_no,
                }
                has_more = (
                    True if page_no < last_page else self.pick(False, None, "true", 1)
                )
                records = [
                    self.call_record(target_date) for _ in range(self.pick(0, 5, 12))
                ]
                valid_body = {
                    self.pick("result", "data", "results"): records,
                    "more": has_more,
                }
                invalid_body = self.pick(
                    *MALFORMED_BODIES, [], {"result": None, "data": records}
                )
                bodies = self.pick(
                    [valid_body], [valid_body], [invalid_body, valid_body]
                )
                if self.random.random() < 0.07:
                    bodies = self.pick([], [valid_body, invalid_body])
                pages += [self.deliver(body, **request) for body in bodies]
        return pages

    def answers(self, requests: list[tuple[str, date]], make_body) -> list[dict]:
        return self.with_copies(
            [
                self.deliver(make_body(), queue_id=queue_id, target_date=target_date)
                for queue_id, target_date in self.random.choices(
                    requests, k=2 * len(requests)
                )
            ]
        )

    def stats_body(self):
        report = self.some_of({name: self.amount() for name in MEASURES})
        edge_case = self.pick(
            *MALFORMED_BODIES, [], [], {"data": []}, {"data": None}, [None, report]
        )
        return self.pick([report, {}], {"data": report}, report, edge_case)

    def listing(self, make_record):
        records = [make_record() for _ in range(self.pick(0, 1, 4))]
        edge_case = self.pick(*MALFORMED_BODIES, {}, {"data": None, "results": records})
        return self.pick(records, {"data": records}, {"results": records}, edge_case)

    def split_record(self):
        time_fields = {
            "interval": self.spelled_time(),
            "timestamp": self.spelled_time(),
        }
        return self.some_of(
            time_fields | {"volume": self.amount(), "count": self.amount()}, 0.6
        )

    def queue_record(self):
        id_fields = {
            "id": self.pick("01", 1, 77, None),
            "queue_id": self.pick("21", 88),
        }
        text_fields = {"description": self.description(), "name": self.description()}
        return self.some_of(id_fields | text_fields, 0.6)

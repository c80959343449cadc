"""Generate a small bank dataset dense in edge cases: ties, boundary values, skewed keys and dirty data.

All data here, including personal details and malformed text, is synthetic.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from bankloom.entities import FILE_COLUMNS

ROW_COUNTS = {
    "customers": 120,
    "accounts": 260,
    "merchants": 40,
    "branches": 20,
    "geos": 40,
    "transactions": 1500,
    "logins": 900,
    "devices": 60,
    "sanctions": 25,
}
ID_RANGES = {
    "customer_id": 40,
    "account_id": 45,
    "merchant_id": 8,
    "branch_id": 6,
    "geo_id": 14,
    "txn_id": 2500,
    "login_id": 1500,
    "device_id": 400,
    "sanction_id": 15,
    "alert_id": 25,
}
NAMES = [
    "ann o'neil",
    "O'NEIL  Ann",
    "Anne O'Neil",
    "Zoë Müller",
    "Zoe Muller",
    "иван петров",
    "Петров Иван",
    "li",
    "l",
    "bo taxi/limo",
    "Ann O'Nei",
]
TIME_FORMATS = [
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S.5+02:00",
    "%m/%d/%Y  %H:%M:%S",
    "%d-%b-%Y %H:%M:%S",
]
FIELD_CHOICES = {
    "dob": [
        "1980-02-29",
        "13/4/1975",
        "4/5/1975",
        "Sept 4, 1990",
        "May 4, 1990",
        "19811301",
        "1981-02-29",
    ],
    "kyc_status": ["VERIFIED", "verified ", "EXPIRED"],
    "address": [
        "1 Elm\nStreet",
        "1  Elm Street",
        '7 "Old" Rd, Flat 2',
        "9 Back\\slash Way",
    ],
    "zip": ["02134", "+7", "98101", "55555", " 31 ", "2134.0", "12345678"],
    "type": ["checking", "money  market", "3rd-party"],
    "balance": ["10", "10.004", "2.675", "-5", "1e3", "99999999.995", "$5"],
    "mcc": ["5411", "007011", "1234567"],
    "category": ["food", "taxi/limo", "(all)"],
    "lat": ["40.7", "-33.9", "90", "51.5", "95", "1,5"],
    "lon": ["-74", "151.2", "180", "0.1234565", "0", "999.9999995"],
    "amount": [
        "10",
        "10",
        "10.00",
        "9",
        "4000",
        "4500",
        "5000",
        "5e3",
        "9999.99",
        "10000",
        "-10",
        "tbd",
        "1e8",
    ],
    "channel": ["CASH", " cash", "POS", "ONLINE", "P2P", "WIRE"],
    "result": ["SUCCESS", "SUCCESS", "success ", "FAILURE", "FAILURE", "LOCKED"],
    "state": ["NY", "NY", "CA", "WA", "NY "],
    "region": ["NY", "CA"],
    "currency": ["USD"],
    "case_id": ["K-1", "K-2", "K-3", "K-4", "k-4", "K-5", "K-6", "K-7"],
    "risk_score": ["50", "50", "99.5"],
}
NUMERIC_FIELDS = {"balance", "amount", "risk_score"}


class EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        """Return a random timestamp from a coarse grid, so that intervals often equal a rule's threshold.

        The base timestamp falls in a daylight saving time gap.
        """
        days = self.pick([0, 0, 1, 3, 4, 64, 64, 71, 72])
        seconds = self.pick([0, 0, 1, 60, 61, 300, 600, 900, 901, 2700, 4501])
        return datetime(2024, 3, 10, 2) + timedelta(days, seconds)

    def value(self, entity: str, column: str) -> str | None:
        id_type = (
            "customer_id"
            if column == "entity_id"
            else column.removeprefix("src_").removeprefix("dst_")
        )
        if column == "merchant_id" and entity == "transactions" and self.chance(0.6):
            return None
        if id_type in ID_RANGES:
            is_hot_key = self.chance(0.02 if id_type == "device_id" else 0.3)
            return f"{id_type[0].upper()}-{1 if is_hot_key else self.random.randint(2, ID_RANGES[id_type])}"
        if column in ("ts", "opened_at", "created_ts"):
            return self.moment().strftime(self.pick(TIME_FORMATS))
        if column == "status":
            return self.pick(
                ["OPEN", "frozen ", "CLOSED"]
                if entity == "accounts"
                else ["POSTED"] * 5 + ["DECLINED"]
            )
        if column in ("name", "entity_name"):
            return (
                self.pick(NAMES)
                if self.chance(0.3)
                else f"{entity} no {self.random.randint(1, 999)}"
            )
        if column == "email":
            return f"User{self.random.randint(1, 50)}@Example.test"
        if column == "phone":
            return (
                f"{self.pick(['', '1-', '(0)'])}212-555-01{self.random.randint(10, 50)}"
            )
        return self.pick(FIELD_CHOICES.get(column, ["a", "B c"]))

    def dirty(self, text: str | None) -> str | None:
        if text is None or not self.chance(0.08):
            return text
        return self.pick(
            [
                None,
                "",
                " \t",
                f"\xa0{text}\N{EM SPACE}",
                f" {text}",
                text.lower(),
                text + "x" * 30,
            ]
        )

    def record(self, entity: str) -> dict[str, str | None]:
        return {
            column: self.dirty(self.value(entity, column))
            for column in FILE_COLUMNS[entity]
        }

    def raw(self, entity: str) -> list[dict]:
        records, row_counts, rows = [], Counter(), []
        for _ in range(ROW_COUNTS[entity]):
            records.append(
                self.pick(records)
                if records and self.chance(0.1)
                else self.record(entity)
            )
            load = (self.moment(), self.pick(["/in/a.csv", "/in/b.csv"]))
            row_counts[load] += 1
            rows.append(
                {
                    "ingest_ts": load[0],
                    "source_file": load[1],
                    "rownum_in_file": row_counts[load],
                    **records[-1],
                }
            )
        redelivered_rows = [
            row for row in rows if (row["ingest_ts"], row["source_file"]) == load
        ]
        return rows + [
            {**row, "source_file": "/in/again.csv"} for row in redelivered_rows
        ]

    def file_lines(self) -> list[dict]:
        lines = []
        for file_index in range(70):
            entity = self.pick(
                [*FILE_COLUMNS, *["accounts", "transactions", "logins"] * 3]
            )
            suffix = self.pick([".csv", ".CSV", ".txt", "", ".csv", ".csv.bak"])
            separator = "," if suffix.lower() == ".csv" else "\t"
            columns = self.random.sample(
                FILE_COLUMNS[entity], len(FILE_COLUMNS[entity]) - self.chance(0.2)
            )
            extra_columns = self.pick(
                [[]] * 8 + [["extra.name"], [""], [columns[0]], [columns[0].upper()]]
            )
            header = [
                f" {name}" if self.chance(0.02) else name
                for name in columns + extra_columns
            ]
            records = [self.record(entity) for _ in range(self.pick([0, 4, 12]))]
            body = [
                self.line([record[name] for name in columns], separator)
                for record in records
            ]
            contents = [
                *self.pick([[], [], [b""], [b"\xff"]]),
                separator.join(header).encode(),
                *body,
            ]
            contents = [b"", b""] if self.chance(0.03) else contents
            contents[0] = self.pick([b"", b"\xef\xbb\xbf"]) + contents[0]
            metadata = {
                "source_file": f"/drop/v1.{file_index}/{entity}{self.pick(['', '_raw'])}{suffix}",
                "delivered_at": datetime(2024, 6, self.pick([20, 24, 27])),
            }
            lines += [
                {**metadata, "line_no": line_no, "content": text}
                for line_no, text in enumerate(contents, start=1)
            ]
        return lines

    def line(self, fields: list[str | None], separator: str) -> bytes:
        fields = self.pick(
            [fields] * 15
            + [[], fields[:2], [*fields, "", ""], ["y" * 4001], ["y" * 4000], [" True"]]
        )
        formatted_fields = []
        for field in fields:
            text = (
                self.pick(["", "NA", "#N/A N/A"])
                if field is None
                else field.replace("\n", " ")
            )
            needs_quotes = separator in text or '"' in text or self.chance(0.1)
            formatted_fields.append(
                '"' + text.replace('"', '""') + '"' if needs_quotes else text
            )
        return separator.join(formatted_fields).encode() + (
            b"\xe2\x82" if self.chance(0.05) else b""
        )

    def image(self, entity: str) -> dict:
        image = {}
        for column in FILE_COLUMNS[entity]:
            value = (
                self.pick([50, 50.0, 2.675, 1e8, "7"])
                if column in NUMERIC_FIELDS
                else self.value(entity, column)
            )
            if not self.chance(0.02):
                image[column.upper()] = (
                    self.pick([None, 5, True]) if self.chance(0.03) else value
                )
        return image

    def as_json(self, image: dict) -> str:
        text = json.dumps(image, separators=(",", ":"))
        return (
            self.pick([text[:-9], text + " x", "[1]", "{}", "null"])
            if self.chance(0.06)
            else text
        )

    def change_events(self) -> list[dict]:
        events, images_by_key = [], {}
        for change_id in range(500):
            entity = self.pick(["accounts", "alerts"])
            key = json.dumps({"ID": self.value(entity, FILE_COLUMNS[entity][0])})
            before = (
                images_by_key.get(key)
                if self.chance(0.7) and key in images_by_key
                else self.image(entity)
            )
            images_by_key[key] = (
                dict(reversed(before.items()))
                if self.chance(0.2)
                else self.image(entity)
            )
            source = {
                "schema_name": self.pick(["APPUSER"] * 12 + ["appuser", None]),
                "table_name": entity.upper(),
                "ts_ms": self.pick([None, 1, 2, 3]),
            }
            event = {
                "change_id": change_id,
                "op": self.pick(["r", "c", "u", "u", "u", "d", None, "x"]),
                "source": source,
                "row_key": None if self.chance(0.03) else key,
                "row_before": self.as_json(before),
                "row_after": (
                    None if self.chance(0.05) else self.as_json(images_by_key[key])
                ),
            }
            events += [event] * self.pick([1, 1, 1, 3])
        return events

    def feed_messages(self) -> list[dict]:
        messages, offsets = [], Counter()
        for _ in range(1200):
            entity = self.pick(
                ["accounts", "transactions", "transactions", "logins", "logins"]
            )
            image = {**self.image(entity), "__op": self.pick("cccrudx")}
            image["__source_ts_ms"] = self.pick([1, 2, 3, 1.5, None])
            value = self.as_json(image).encode()
            value = (
                self.pick([None, b"", b"ping", value.replace(b"-", b"-\xff", 1)])
                if self.chance(0.06)
                else value
            )
            topic = (
                self.pick(["a topic/with=odd marks", ""])
                if self.chance(0.02)
                else f"orcl.APPUSER.{entity.upper()}"
            )
            if messages and self.chance(0.1):
                replayed_message = self.pick(messages)
                topic = replayed_message["topic"]
                value = replayed_message["msg_value"]
            partition = self.pick([0, 0, 0, 1, 2])
            offsets[topic, partition] += self.pick([1] * 20 + [2, 5])
            messages.append(
                {
                    "topic": topic,
                    "partition_no": partition,
                    "offset_no": offsets[topic, partition] - 1,
                    "sent_at": self.moment()
                    + timedelta(
                        20, hours=self.pick([0, 2]), milliseconds=self.pick([0, 1])
                    ),
                    "msg_key": self.pick(
                        [None, b"", b"\xff", b"k1", b"k2", self.random.randbytes(1)]
                    ),
                    "msg_value": value,
                }
            )
        return messages


def write_edge_case_dataset(folder: Path, seed: int = 7) -> None:
    """Write the twelve input tables as Parquet files, with rows in random order."""
    generator = EdgeCaseBankGenerator(seed)
    tables = {f"raw_{entity}": generator.raw(entity) for entity in ROW_COUNTS}
    tables.update(
        file_lines=generator.file_lines(),
        change_events=generator.change_events(),
        feed_messages=generator.feed_messages(),
    )
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        if name == "feed_messages":
            table = table.set_column(
                1, "partition_no", table["partition_no"].cast(pa.int32())
            )
        pq.write_table(table, folder / f"{name}.parquet")

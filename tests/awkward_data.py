"""Generate a small, random synthetic dataset dominated by edge cases.

Rows are skewed towards one subscription, one resource and one duplicated charge. Strings may be
empty, padded, accented or contain delimiters; costs may be zero, negative or use all 22 decimals.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    HEADER,
    DataFrameBuilder,
    charge,
    csv_file,
    guid,
    march,
    record_line,
)

NAMES = [
    "",
    " ",
    "Core Platform",
    "Unassigned",
    "Büro",
    " büro",
    'a,"b"\nc',
    "🧪",
    "ｚ",
]
TAG_NAMES = [
    "env",
    "team",
    "app",
    "owner",
    "costcenter",
    "région",
    "app:tier",
    "hidden-title",
]
TAG_VALUES = ["", "prod", "dev", "heron", "otter", "île brume", "tier:prod", "n/a"]
MALFORMED_TAGS = ["{", "[1]", '{"a":[1]}', '{"a":"1","A":"2"}']


class EdgeCaseDataGenerator:
    """Generates the source tables deterministically from a seed."""

    def __init__(self, builder: DataFrameBuilder, seed: int) -> None:
        self.make = builder
        self.chance = random.Random(seed)

    def write(self, data_dir: str) -> str:
        records, tags = self.make.history(*self._charges(900, -75, -1))
        batches = self._batches()
        exports, lines = self._exports()
        tables = {
            "usage_records": records,
            "usage_tags": tags,
            "usage_stage": self.make.stage(
                *map(_with_tag_array, self._charges(80, -22, 2))
            ),
            "feed_batches": self.make.table("feed_batches", batches),
            "usage_feed": self.make.feed(*map(self._as_fed, self._charges(400, -6, 8))),
            "billing_exports": self.make.table("billing_exports", exports),
            "export_lines": self.make.table("export_lines", lines),
        }
        for name, df in tables.items():
            df.repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
        return data_dir

    def _charges(self, count: int, first_day: int, last_day: int) -> list[dict]:
        distinct = [self._charge(first_day, last_day) for _ in range(count * 2 // 3)]
        return distinct + [distinct[0]] * (count // 4) + distinct[: count // 12]

    def _charge(self, first_day: int, last_day: int) -> dict:
        pick = self.chance.choice
        tag_names = self.chance.sample(TAG_NAMES, self.chance.randint(0, 3))
        if self.chance.random() < 0.1:
            tag_names.append(pick(["link:", "Hidden-Link:"]) + self._resource())
        return charge(
            usage_date=march(self.chance.randint(first_day, last_day)),
            department_id=pick([1, 1, -2, 3]),
            account_id=pick([1, 1, 2, 30]),
            subscription_guid=guid(pick([1, 1, 1, 2, 3, self.chance.randint(4, 40)])),
            department_name=self._spelt(pick(NAMES)),
            account_name=self._spelt(pick(NAMES)),
            subscription_name=self._spelt(pick(NAMES)),
            resource_group=self._spelt(pick(NAMES)),
            product=self._spelt(pick(NAMES)),
            cost_center=self._spelt(pick(NAMES)),
            instance_id=self._resource(),
            usage_location=self._spelt(pick(["", "NorthVale", "ÎleBrume", "IleBrume"])),
            meter_id=guid(self.chance.randint(1, 200)),
            meter_category=self._spelt(pick(["Compute", "Storage", "a:b", "a", ""])),
            meter_subcategory=pick(["c", "b:c", ""]),
            meter_name=f"m{self.chance.randint(1, 40)}",
            consumed_service=pick(["", " ", "V.Own"]),
            cost=pick(
                [
                    0,
                    -1,
                    1,
                    90,
                    Decimal(self.chance.randint(-(10**23), 10**24)).scaleb(-22),
                ]
            ),
            consumed_quantity=pick(
                [0, Decimal(self.chance.randint(0, 10**27)).scaleb(-16)]
            ),
            resource_rate=pick([0, 1]),
            tags={
                self._spelt(name): self._spelt(pick(TAG_VALUES)) for name in tag_names
            },
        )

    def _resource(self) -> str:
        number = self.chance.choice(
            [0, self.chance.randint(1, 9), self.chance.randint(1, 120)]
        )
        path = f"/subscriptions/s/resourceGroups/g/providers/V.Disk/items/r{number}"
        return self._spelt(self.chance.choice([path] * 8 + ["", "bare", path[:34]]))

    def _spelt(self, text: str) -> str:
        return self.chance.choice([text, text, text.upper(), text.lower(), f"{text}  "])

    def _as_fed(self, fields: dict) -> dict:
        row = {
            **fields,
            "batch_id": self.chance.randint(1, 8),
            "tags": json.dumps(fields["tags"]),
        }
        for name in (
            "instance_id",
            "consumed_service",
            "resource_guid",
            "account_name",
            "tags",
        ):
            if self.chance.random() < 0.1:
                row[name] = None
        if row["batch_id"] == 3 and self.chance.random() < 0.5:
            invalid_fields = [
                {"cost": 10**6},
                {"product": "x" * 151},
                *({"tags": t} for t in MALFORMED_TAGS),
            ]
            row |= self.chance.choice(invalid_fields)
        return row

    def _batches(self) -> list[tuple]:
        """Generate batches with tied fetch times. Batch 8 is omitted and batch 9 has no rows."""
        start_days = {
            batch_id: self.chance.randint(-6, 5)
            for batch_id in (1, 2, 3, 4, 5, 6, 7, 9)
        }
        fetch_times = [datetime(2024, 3, day, 23) for day in (9, 10, 11)]
        return [
            (batch_id, march(start), march(start + 3), self.chance.choice(fetch_times))
            for batch_id, start in start_days.items()
        ]

    def _exports(self) -> tuple[list[tuple], list[tuple]]:
        exports, lines = [], []
        for month, first_day, last_day in [(1, -62, -27), (2, -30, 2), (3, -1, 12)]:
            for attempt in range(1, self.chance.randint(3, 5)):
                export_id = month * 10 + attempt
                status = self.chance.choice([200] * 8 + [500, None, 404, 401])
                exports.append((export_id, date(2024, month, 1), attempt, status))
                for file_id in (export_id * 10, export_id * 10 + 1):
                    numbered = enumerate(self._file(first_day, last_day), start=1)
                    lines += [
                        (file_id, line_no, export_id, text)
                        for line_no, text in numbered
                    ]
        return exports, lines

    def _file(self, first_day: int, last_day: int) -> list[str]:
        header = self.chance.sample([*HEADER, "Note"], len(HEADER) + 1)
        lines = [
            record_line(
                header, **{**fields, "tags": json.dumps(fields["tags"], indent=1)}
            )
            for fields in self._charges(24, first_day, last_day)
        ]
        if self.chance.random() < 0.15:
            lines[self.chance.randrange(len(lines))] = lines[0][
                : self.chance.randint(1, 200)
            ]
        line_end = self.chance.choice(["", "\r"])
        return [line + line_end for line in csv_file(*lines, "", header=header)]


def _with_tag_array(fields: dict) -> dict:
    entries = [{"name": name, "value": value} for name, value in fields["tags"].items()]
    return {**fields, "tags": json.dumps(entries) if entries else ""}

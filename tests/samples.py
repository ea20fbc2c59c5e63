"""Input tables for tests. All people, addresses, numbers and malformed values are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from musterbook import schemas

SCHEMAS = {
    "signups": schemas.SIGNUPS,
    "shifts": schemas.SHIFTS,
    "venue_rules": schemas.VENUE_RULES,
    "shift_sheet": schemas.SHIFT_SHEET,
    "signup_changes": schemas.SIGNUP_CHANGES,
    "signup_files": schemas.UPLOADS,
    "catalog_files": schemas.UPLOADS,
}
RULES = [
    {"keyword": "North Fields", "location": "North Fields"},
    {"keyword": "Arena", "location": "Arena"},
    {"keyword": "Hotel", "location": "Hotel"},
    {"keyword": "Großhalle", "location": "Großhalle"},
    {"keyword": "Grosshalle", "location": "Grosshalle"},
    {"keyword": "Pier 9+ o'dock", "location": "Pier 9+ o'dock"},
]
GATE = {
    "task": "Gate - Cup (Arena)",
    "shift_date": "2025/06/01",
    "start_time": "9:00 AM",
    "end_time": "11:00 AM",
}
TRICKY_TEXTS = [
    " ",
    "  two  ",
    "N/A ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "lone\rreturn",
    "\n",
    "ends\r",
    "#first",
    "tab\t",
    "日陰 𠮷 🙂",
    "a\n\nb",
    '",\n"',
    "Task",
]


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Each first column defaults to the 1-based row number."""
    rows.setdefault("venue_rules", RULES)
    for name, schema in SCHEMAS.items():
        numbered_rows = [
            {schema.names[0]: n, **row} for n, row in enumerate(rows.get(name, []), 1)
        ]
        table = pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def signup(name: str, **changes) -> dict:
    """Build a valid signup row for the gate shift."""
    return {
        **GATE,
        "who": f"{name} Poe",
        "email": f"{name.lower()}@example.com",
        "first_name": name,
        "last_name": "Poe",
        "hours": 2.0,
        "spots_claimed": 1,
        "signup_raw": "2025/05/01 08:00:00",
        **changes,
    }


def shift(spots: int | None, **changes) -> dict:
    """Build a catalog row for the gate shift."""
    return {**GATE, "location": "Arena", "spots": spots, **changes}


def change(src_ord: int, kind: str, offset_minutes: float, **row) -> dict:
    """Build a change event ``offset_minutes`` after the default :func:`signup` timestamp."""
    signup_at = datetime(2025, 5, 1, 8, tzinfo=timezone.utc)
    changed_at = signup_at + timedelta(minutes=offset_minutes)
    return {"src_ord": src_ord, "change_kind": kind, "changed_at": changed_at, **row}


def format_time(minutes: int) -> str:
    hour, minute = divmod(minutes % 1440, 60)
    return f"{(hour + 11) % 12 + 1}:{minute:02d} {'AM' if hour < 12 else 'PM'}"


def make_edge_case_rows(seed: int, num_signups: int = 600) -> dict[str, list[dict]]:
    """Generate small tables with many ties, nulls and edge-case values.

    The data is skewed: one shift and one person each account for about a third of the signups,
    and one signup accounts for a third of the changes.
    """
    generator = _RowGenerator(seed)
    catalog = [generator.catalog_row() for _ in range(num_signups // 5)]
    export = [generator.export_row() for _ in range(num_signups)]
    export += generator.random.sample(export, num_signups // 20)
    export = [{**row, "src_ord": 7 * n - 100} for n, row in enumerate(export)]
    changes = [
        {**generator.change_row(export), "change_id": 3 * n - 9}
        for n in range(num_signups // 3)
    ]
    sheet = generator.random.sample(catalog, len(catalog) * 4 // 5) + [
        generator.catalog_row(),
        {},
    ]
    return {
        "signups": generator.random.sample(export, len(export)),
        "shifts": catalog,
        "signup_changes": changes
        + generator.random.choices(changes, k=len(changes) // 5),
        "shift_sheet": [generator.sheet_row(row) for row in sheet],
        "signup_files": generator.uploads(export, schemas.SIGNUP_HEADERS),
        "catalog_files": generator.uploads(catalog, schemas.CATALOG_HEADERS),
    }


class _RowGenerator:
    _DATES = [
        "2024/06/01",
        "2025/06/01",
        "2025/06/02",
        "2025/12/31",
        "2026/01/01",
        "1969/12/31",
    ]
    _BAD_DATES = [
        None,
        "TBD",
        "2025/02/30",
        "2025-06-01",
        "2025/6/1",
        "2025/06/01 ",
        "",
    ]
    _BAD_CLOCKS = [
        None,
        "13:00 PM",
        "0:30 AM",
        "7:15AM",
        " 7:15 AM",
        "7:60 AM",
        "9:00 AM\n",
    ]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.shifts = [self._shift() for _ in range(70)]
        self.people = [self._person() for _ in range(70)]

    def catalog_row(self) -> dict:
        row = self._garbled(self._one_of(self.shifts, hot=0.2))
        venue = row["location"]
        return {
            **row,
            "location": self._mostly(
                venue, None, venue.upper(), venue.lower(), venue + " ", ""
            ),
            "spots": self._mostly(self.random.randint(1, 5), None, 0, -1),
            "duration": "2:00:00",
            "website_updated": self._mostly("x", None, *TRICKY_TEXTS),
        }

    def sheet_row(self, row: dict) -> dict:
        cells = {name: row.get(name) or "" for name in schemas.CATALOG_HEADERS}
        spots = self._mostly(str(cells["spots"]), "six", "9", " 2", "1" * 10, None)
        return {**cells, "spots": spots}

    def export_row(self) -> dict:
        choice = self.random.choice
        row = self._garbled(self._one_of(self.shifts, hot=0.4))
        del row["location"]
        if self.random.random() < 0.08:
            return row
        signup_at = choice(
            [datetime(2025, 3, 9, 2), datetime(2025, 5, 18), datetime(2025, 12, 31, 23)]
        )
        signup_at += timedelta(
            seconds=choice([0, 1, 900, 1800, 1801, 3600, 5401, 86400, 86401])
        )
        timestamp = f"{signup_at:%Y/%m/%d %H:%M:%S}"
        tab_separated = timestamp.replace(" ", "\t")
        timestamp_variants = [
            None,
            " ",
            timestamp[:10],
            f" {timestamp}",
            tab_separated,
            "6/1/25 9:00 PM",
        ]
        return {
            **row,
            **self._one_of(self.people, hot=0.33),
            "hours": self._mostly(
                choice([1.0, 2.0, 2.25]), None, 0.0, -1.5, math.nan, math.inf
            ),
            "spots_claimed": self._mostly(1, None, 0, -2, 3, 2**31 - 1),
            "description": self._mostly("Report to the lead.", None, ""),
            "requester": choice(
                [None, None, " ", self._one_of(self.people, hot=0.3)["email"]]
            ),
            "comment": choice(
                [None, None, None, "", choice(TRICKY_TEXTS), "no nuts. coming by bus"]
            ),
            "phone": choice(
                [None, "000-000-0000", "555", f"+999 (000) 01{choice(range(10, 61))}"]
            ),
            "shirt_size": self._mostly(
                choice(["S", "M", "2XL"]), None, "m ", "", "Large"
            ),
            "signup_raw": self._mostly(
                timestamp, *timestamp_variants, "2025/02/30 10:00:00"
            ),
            "checkin_raw": choice(
                [None, "yes", f"{row['shift_date']} 09:10:0{choice('01')}"]
            ),
        }

    def change_row(self, export: list[dict]) -> dict:
        kind = self._mostly(
            self.random.choice(["upsert", "cancel"]), None, "hold", "Cancel"
        )
        changed_at = datetime(2025, 5, 18, tzinfo=timezone.utc) + timedelta(
            seconds=self.random.choice([-1, 0, 900.5, 172_800, 172_800.5, 174_600])
        )
        return {
            "src_ord": self._mostly(
                self._one_of(export, hot=0.33)["src_ord"], None, 90001, 90002
            ),
            "change_kind": kind,
            "changed_at": self._mostly(changed_at, None, changed_at),
            **({} if kind == "cancel" else self.export_row()),
        }

    def uploads(self, rows: list[dict], headers: dict[str, str]) -> list[dict]:
        """Split rows into CSV uploads of varied layouts, plus empty, superseded and invalid files."""
        third = len(rows) // 3
        chunks = [rows[:third], *(rows[third + start :: 6] for start in range(6))]
        contents = [self._csv(chunk, headers) for chunk in chunks]
        incomplete_headers = {
            name: header for name, header in headers.items() if name != "start_time"
        }
        contents += [
            "",
            None,
            "\n",
            self._csv([], headers),
            self._csv(rows[:5], incomplete_headers),
        ]
        files = [
            {"file_name": f"meet {n}.csv", "content": text}
            for n, text in enumerate(contents)
        ]
        files.append(
            {"file_name": "meet 1.csv", "content": self._csv(rows[:9], headers)}
        )
        return [{"file_id": 5 * n - 12, **file} for n, file in enumerate(files)]

    def _csv(self, rows: list[dict], headers: dict[str, str]) -> str:
        optional_columns = sorted(
            schemas.OPTIONAL_SIGNUP_COLUMNS | schemas.OPTIONAL_CATALOG_COLUMNS
        )
        omitted_columns = self.random.sample(optional_columns, 2)
        columns = [name for name in headers if name not in omitted_columns] + ["note"]
        self.random.shuffle(columns)
        line_ending = self.random.choice(["\n", "\r\n", "\r\r\n"])
        buffer = io.StringIO(newline="")
        buffer.write(self.random.choice(["", "\N{BYTE ORDER MARK}"]))
        buffer.write(self.random.choice(["", line_ending]))
        quoting = self.random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(headers.get(name, name) for name in columns)
        for row in rows:
            fields = [self._cell(row.get(name)) for name in columns]
            ragged_rows = [fields, fields[:4], [*fields, "surplus"], [""], []]
            writer.writerow(self._mostly(fields, *ragged_rows))
        return self.random.choice(
            [buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)]
        )

    def _cell(self, value):
        if value is None:
            return self.random.choice(["", "N/A", "null", "-1.#IND"])
        if isinstance(value, str):
            return value
        return self._mostly(
            value, " 2.0 ", "2.5", "+1", "1e1", "2.", "3" * 11, "six", "-0"
        )

    def _shift(self) -> dict:
        choice = self.random.choice
        venue = choice(
            ["Arena", "Arena", "Arena", "Großhalle", "Grosshalle", "Pier 9+ o'dock"]
        )
        start = choice([0, 425, 480, 540, 540, 600, 660, 675, 720, 1320, 1410])
        return {
            "task": f"{choice(['Gate - Cup', 'Straße - Cup - Final', 'Café', 'Cafés'])} ({venue})",
            "location": venue,
            "shift_date": choice(self._DATES[1:3] * 2 + self._DATES),
            "start_time": format_time(start),
            "end_time": format_time(start + choice([0, 5, 60, 60, 120, 120, 240])),
        }

    def _person(self) -> dict:
        choice = self.random.choice
        first_name = choice(
            ["Amy", "amy ", "Zoë", "Ｚed", "𠮷", "Bo", "a:b", " ", None]
        )
        last_name = choice(["Poe", "POE", "Weiß", "WEISS", None])
        email = f"p{self.random.randint(1, 30)}@example.com"
        return {
            "who": self._mostly(f"{first_name} {last_name}", " ", "", "Pat"),
            "email": self._mostly(
                email, None, "NONE", " ", email.upper(), f"{email}\t"
            ),
            "first_name": first_name,
            "last_name": last_name,
        }

    def _garbled(self, row: dict) -> dict:
        task, start = row["task"], row["start_time"]
        role, venue = task.split(" (")
        typos = [task[1:], "x𠮷" + task, task[1] + task[0] + task[2:], "wxyz" + task]
        return {
            **row,
            "task": self._mostly(
                task, None, task.lower(), f"{role.upper()} ({venue}", *typos
            ),
            "shift_date": self._mostly(row["shift_date"], *self._BAD_DATES, odds=0.05),
            "start_time": self._mostly(
                self._mostly(
                    start, start.zfill(8), start.lower(), start.replace(" ", " \t")
                ),
                *self._BAD_CLOCKS,
                odds=0.05,
            ),
            "end_time": self._mostly(
                row["end_time"], None, "late", "8:45 AM", "12:00 AM"
            ),
        }

    def _one_of(self, rows: list[dict], hot: float) -> dict:
        return rows[1] if self.random.random() < hot else self.random.choice(rows)

    def _mostly(self, default, *alternatives, odds: float = 0.15):
        return (
            self.random.choice(alternatives) if self.random.random() < odds else default
        )

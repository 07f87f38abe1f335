"""Generate small source tables with far more data quality issues than real data. All values are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.files import workbook

# HOT is a skewed key: its district-level rows make up about a third of the case rows.
LOCATION_NAMES = {
    "HOT": ["North", "South", "East", "West", None],
    "BRA": ["Brazil"],
    "BRB": [" brazil ", "Old Name"],
    "CHL": ["Chile", "Chile", "Chile", None],
    "CUB": ["Cuba"],
    "NIL": ["Old Name", "Ærø"],
    "ZRO": ["ærø", ""],
    "NEG": ['Line\nBreak, "Quoted"'],
}
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "hot",
    " BRA ",
    "CUB\t",
    "OWID",
    "OWIDX",
    "owid_wrl",
    " OWID_WRL",
    "ÅLA",
]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2021-02-30",
    "2021-1-5",
    " 2021-01-05",
    "2021-01-05\n",
    "2021-01-05 25:00:00",
    "2021-01-05 10:00:00",
    "2021/01/05",
    "20210105",
    "44197.75",
    "0000-01-01",
    "1500-03-01",
    "1969-12-31",
    "2031-01-01",
]
EDGE_CASE_NUMBERS = [
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e20,
    0.0,
    0.5,
    -2.5,
    2.5,
    0.49999999999999994,
    5e12,
]
POPULATIONS = {"HOT": 20_000.0, "NIL": None, "ZRO": 0.0, "NEG": -400.0}

# Covers 2020-09-06, when a DST transition skips midnight in the test session's time zone.
FIRST_DAY, N_DAYS = date(2020, 8, 20), 60


def write_messy_tables(output_dir: Path, like: str, seed: int = 7) -> None:
    """Write all eleven source tables, using the schemas of the tables in the ``like`` directory."""
    generator = _MessyDataGenerator(random.Random(seed), like)
    tables = {
        name: generator.panel(name)
        for name in (
            "cases_dataset",
            "tests_dataset",
            "hospital_dataset",
            "vaccination_dataset",
        )
    }
    tables["country_dataset"] = generator.countries()
    tables["landed_files"] = generator.files(tables)
    tables |= {
        "country_meta": generator.metadata(),
        "policy_dataset": generator.policies(),
        "country_payloads": generator.payloads(),
        "case_revisions": generator.revisions(),
    }
    arrival_times = (
        datetime(2020, 8, 20) + timedelta(hours=7 * i % 2000) for i in count()
    )
    tables["case_first_reports"] = [
        row | {"received_at": ts}
        for row, ts in zip(tables["cases_dataset"], arrival_times)
    ]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, generator.schema(name)),
            output_dir / f"{name}.parquet",
        )


def write_empty_tables(output_dir: Path, like: str) -> None:
    """Write every table with no rows, except ``landed_files``, which contains one header-only file."""
    for path in Path(like).glob("*.parquet"):
        header_only_file = {
            "file_path": "a/cases_dataset.csv",
            "modified_at": datetime(2021, 8, 1),
            "content": b"iso_code,date\n",
        }
        rows = [header_only_file] if path.stem == "landed_files" else []
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(path)), output_dir / path.name
        )


class _MessyDataGenerator:
    def __init__(self, rng: random.Random, like: str):
        self.chance, self.like = rng, like

    def schema(self, table: str) -> pa.Schema:
        return pq.read_schema(f"{self.like}/{table}.parquet")

    def mostly(self, default: object, edge_cases: list, share: float = 0.1) -> object:
        return (
            self.chance.choice(edge_cases) if self.chance.random() < share else default
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.chance.choices(rows, k=len(rows) // 10)
        return self.chance.sample(rows_with_duplicates, len(rows_with_duplicates))

    def rows(self, table: str, keys: list[dict]) -> list[dict]:
        numeric_columns = [
            field.name for field in self.schema(table) if field.type == pa.float64()
        ]
        return [
            {
                name: self.mostly(float(self.chance.randrange(300)), EDGE_CASE_NUMBERS)
                for name in numeric_columns
            }
            | key
            for key in keys
        ]

    def day_keys(self, districts: int, share: float) -> list[dict]:
        return [
            {
                "iso_code": self.mostly(code, EDGE_CASE_CODES, 0.05),
                "date": self.mostly(
                    (FIRST_DAY + timedelta(days=day)).isoformat(), EDGE_CASE_DATES, 0.05
                ),
                "location": self.chance.choice(names),
                "continent": self.chance.choice(
                    [" south america", None] if code < "D" else ["Asia"]
                ),
                "tests_units": self.chance.choice(
                    [None, "", " people\r\ntested ", "a;b|c,d"]
                ),
            }
            for code, names in LOCATION_NAMES.items()
            for day in range(N_DAYS)
            for _ in range(districts if code == "HOT" else 1)
            if self.chance.random() < share
        ]

    def panel(self, table: str) -> list[dict]:
        is_cases = table == "cases_dataset"
        keys = self.day_keys(
            districts=4 if is_cases else 1, share=0.95 if is_cases else 0.7
        )
        return self.with_repeats(self.rows(table, keys))

    def countries(self) -> list[dict]:
        numeric_strings = [
            "12.5",
            " 7 ",
            "1e3",
            "+.5",
            "-3.",
            "2.450.125",
            "1,234.50",
            "$ 12",
            "1d",
            "NaN",
            "-",
            "1e999",
            "",
            None,
        ]
        keys = [
            {
                "iso_code": code,
                "population": POPULATIONS.get(
                    code, self.chance.choice([40_000.0, 1_000.5])
                ),
                "gdp_per_capita": self.chance.choice(numeric_strings),
                "population_density": self.chance.choice(numeric_strings),
            }
            for code in [*LOCATION_NAMES, *EDGE_CASE_CODES[:-1]] * 3
        ]
        return self.with_repeats(self.rows("country_dataset", keys))

    def metadata(self) -> list[dict]:
        regions = dict.fromkeys(
            ["HOT", "bra", "BRB", "CHL", " CUB", "ZRO"], " Americas"
        ) | {"NIL": "", "OWID": "Polar"}
        keys = [
            {
                "iso_code": code,
                "region": regions.get(code),
                "subregion": self.chance.choice([None, "Isles", "isles "]),
                "country_name": self.chance.choice([None, "", "Cuba", f"Land {code}"]),
                "languages": self.chance.choice([None, " a,b "]),
            }
            for code in [*regions, "NEG", "XXX"] * 2
        ]
        return self.rows("country_meta", keys)

    def policies(self) -> list[dict]:
        edge_cases = [
            None,
            0,
            -5,
            999_999_999,
            20200230,
            2020091,
            10**12 - 1,
            10**18 - 1,
            2**63 - 1,
            10**9,
            10**12,
            10**18,
        ]
        keys = []
        for key in self.day_keys(districts=3, share=0.2):
            timestamp = datetime(2020, 8, 25) + timedelta(
                seconds=self.chance.uniform(0, N_DAYS * 86_400)
            )
            epoch_seconds = (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)
            encodings = [
                epoch_seconds,
                epoch_seconds * 10**3,
                epoch_seconds * 10**9,
                int(f"{timestamp:%Y%m%d}"),
            ]
            ingested_at = self.mostly(
                timestamp, [None, datetime(1969, 12, 31, 23, 59, 59, 5)]
            )
            keys.append(
                key
                | {
                    "date": self.mostly(self.chance.choice(encodings), edge_cases, 0.2),
                    "ingested_at": ingested_at,
                }
            )
        return self.with_repeats(self.rows("policy_dataset", keys))

    def revisions(self) -> list[dict]:
        keys = [
            key
            | {
                "revision_id": revision_id,
                "received_at": datetime(2020, 9, 6, 0, 30)
                + timedelta(days=self.chance.randrange(9)),
            }
            for revision_id, key in enumerate(
                self.chance.choices(self.day_keys(districts=4, share=0.08), k=120)
            )
        ]
        return self.with_repeats(self.rows("case_revisions", keys))

    def payloads(self) -> list[dict]:
        def build_record(code: str | None) -> dict:
            fields = {
                "name": {
                    "common": f" Ilha {code}",
                    "official": "União",
                    "nativeName": {"x": {}},
                },
                "region": "Americas",
                "capital": self.chance.choice([[], None, ["Um", "Dois"]]),
                "area": self.chance.choice([1.5, "2.5", "large", None]),
                "latlng": self.chance.choice([[], [1.25], [1, -2.5]]),
                "languages": self.chance.choice([{}, None, {"z": "Zeta", "a": "Alfa"}]),
                "currencies": self.chance.choice(
                    [{}, {"ZZZ": {"name": "Z"}, "AAA": {}}]
                ),
                "population": self.chance.choice(
                    [self.chance.randrange(10**10), "12", "many"]
                ),
            }
            return {"cca3": code} | {
                name: value
                for name, value in fields.items()
                if self.chance.random() < 0.85
            }

        arrays = [
            [
                build_record(code)
                for code in self.chance.choices(
                    ["bra", "BRA ", "CHL", "NEW", None], k=4
                )
            ]
            for _ in range(6)
        ]
        bodies = [
            json.dumps(array, indent=self.chance.choice([None, 2])) for array in arrays
        ]
        responses = [
            (200, body)
            for body in [
                *bodies,
                bodies[0][:-1],
                bodies[0] + "]",
                "[]",
                "[{}]",
                json.dumps(build_record("ONE")),
                None,
            ]
        ]
        return [
            {
                "payload_id": payload_id,
                "fetched_at": datetime(2021, 7, self.chance.choice([1, 2])),
                "http_status": status,
                "body": body,
            }
            for payload_id, (status, body) in enumerate(
                [*responses, (503, bodies[0]), (429, "<h1>Slow down</h1>")]
            )
        ]

    def files(self, tables: dict[str, list[dict]]) -> list[dict]:
        contents = {
            "a/notes.txt": b"x",
            "a/old/cases_dataset.csv": b"x",
            "a/.hidden.csv": b"x",
            "a/tests_dataset.Csv": b"x",
        }
        for table, rows in tables.items():
            for batch_dir, delimiter in zip("abcd", ",;\t|"):
                columns = [
                    name
                    for name in self.schema(table).names
                    if name == "iso_code" or self.chance.random() < 0.95
                ]
                self.chance.shuffle(columns)
                header = [
                    self.chance.choice(
                        [name, f" {name} ", name.replace("_", " ").title()]
                    )
                    for name in columns
                ]
                cells = [
                    [self.cell(row[name]) for name in columns]
                    for row in self.chance.sample(rows, len(rows) // 4)
                ]
                lines = [
                    self.line(row, delimiter)
                    for row in [header, ["NA", ""], *cells, [*cells[0], "extra"]]
                ]
                file_variants = {
                    f"{table}.csv": "\r\n\r\n".join(lines).encode("utf-8-sig"),
                    f"{table.title()}.XLS": "\n".join(lines).encode(),
                    f"{table}.xlsx": workbook([header, *cells]),
                    f"{table}.xls": workbook([line] for line in lines),
                }
                name = list(file_variants)[(len(table) + "abcd".index(batch_dir)) % 4]
                contents[f"{batch_dir}/{name}"] = file_variants[name]
        contents["a/Site list (v2).xlsx"] = workbook(
            [
                ["a b", "a-b", "A_B_2", None, "9%", "Open?", "Seen"],
                [1, "x", "NA", 2.5, None, True, datetime(2020, 9, 6, 0, 30)],
            ]
        )
        return [
            {"file_path": path, "modified_at": datetime(2021, 8, 1), "content": data}
            for path, data in contents.items()
        ]

    def cell(self, value: object) -> object:
        return (
            str(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    def line(self, row: list, delimiter: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

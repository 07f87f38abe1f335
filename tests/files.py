"""Builders for landed test files, and single-machine reference parsers for validating the Spark readers."""

import csv
import io
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epilake.operators.reshape import create_literal_df

EXCEL_EPOCH = datetime(1899, 12, 30)
NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
}

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def build_workbook_from_xml(
    rows_xml: str,
    shared_strings_xml: str = "",
    styles_xml: str = _STYLES,
    settings: str = "",
) -> bytes:
    """Build an XLSX workbook with the given rows in its first sheet.

    That sheet is stored as ``sheet2.xml``, after a dummy sheet, to catch readers that rely on file order.
    """

    def build_relationships(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    sheets_xml = '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(rows: Iterable[Sequence]) -> bytes:
    """Build a workbook of strings, numbers, booleans and datetimes, with up to 26 columns. ``None`` omits a cell."""
    shared_strings: dict[str, int] = {}

    def build_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    rows_xml = "".join(
        f'<row r="{row_num}">{"".join(build_cell(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, 1)
    )
    return build_workbook_from_xml(
        rows_xml, "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    )


def write_landing_files(landing_dir: Path, contents: Mapping[str, bytes | str]) -> str:
    """Write files to a landing directory on disk and return its path."""
    for path, content in contents.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)


def create_landed_files_df(
    spark: SparkSession, contents: Mapping[str, bytes | str]
) -> DataFrame:
    """Create a DataFrame of landed files from a mapping of paths to contents."""
    rows = [
        (path, datetime(2021, 8, 1), data.encode() if isinstance(data, str) else data)
        for path, data in contents.items()
    ]
    return create_literal_df(
        spark, rows, "file_path string, modified_at timestamp_ntz, content binary"
    )


@dataclass
class ParsedFile:
    """The in-memory result of parsing a file.

    ``sheet`` holds a workbook's raw cells, before any splitting on a delimiter.
    ``skipped`` holds the records with more fields than the header, keyed by record number.
    """

    path: str
    header: list[str]
    records: list[list]
    delimiter: str | None
    sheet: list[list] | None
    skipped: dict[int, list[str]]

    @property
    def table(self) -> str:
        return self.path.split("/")[1].rpartition(".")[0].upper()

    @property
    def names(self) -> list[str]:
        column_names: list[str] = []
        for raw_name in self.header:
            name = "_".join(re.findall("[a-z0-9]+", raw_name.lower())) or "c_col"
            name = (f"c_{name}" if name[0].isdigit() else name)[:240].upper()
            candidates = [
                name,
                *(f"{name}_{suffix}" for suffix in range(2, len(self.header) + 2)),
            ]
            column_names.append(
                next(
                    candidate
                    for candidate in candidates
                    if candidate not in column_names
                )
            )
        return column_names


def read_landed_files(data_dir: str) -> list[ParsedFile]:
    """Parse the CSV and Excel files in ``landed_files.parquet`` whose paths are accepted for ingestion."""
    landed_files = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    path_pattern = re.compile(r"[^/]*/[^./][^/]*\.(csv|CSV|xlsx?|XLSX?)")
    return [
        parse_file(file["file_path"], file["content"])
        for file in landed_files
        if path_pattern.fullmatch(file["file_path"])
    ]


def parse_file(path: str, content: bytes) -> ParsedFile:
    """Parse a CSV or XLSX file using the standard library."""
    if path.lower().endswith(".csv") or not content.startswith(b"PK\x03\x04"):
        text = content.decode("utf-8-sig").lstrip("\r\n")
        delimiter = max(
            ",;\t|", key=re.sub('"[^"]*"', "", text).partition("\n")[0].count
        )
        return _split_header_and_records(
            path,
            csv.reader(io.StringIO(text, newline=""), delimiter=delimiter),
            delimiter,
            None,
        )
    sheet = _read_first_sheet(content)
    records = [
        [None if value in NULL_MARKERS else value for value in row] for row in sheet[1:]
    ]
    if len(sheet[0]) == 1:
        lines = [str(row[0]) for row in sheet if row[0]]
        for delimiter in ",;\t|":
            if delimiter in "".join(lines[:2]):
                return _split_header_and_records(
                    path,
                    (next(csv.reader([line], delimiter=delimiter)) for line in lines),
                    delimiter,
                    sheet,
                )
    return ParsedFile(
        path, [raw_name or "" for raw_name in sheet[0]], records, None, sheet, {}
    )


def parse_number(value: object) -> float | None:
    """Parse a numeric cell or decimal string as a float, or return ``None`` if it is not numeric."""
    return (
        float(str(value))
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value))
        else None
    )


def normalize_date(value: object) -> str | None:
    """Convert an Excel serial, date or timestamp to an ISO date, or ``None`` if invalid or outside 2019-2024."""
    text = str(value).strip(" ")
    parsed_date = None
    if re.fullmatch(r"\d{1,6}(\.\d+)?", text):
        parsed_date = (EXCEL_EPOCH + timedelta(days=int(float(text)))).date()
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            parsed_date = datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return (
        parsed_date.isoformat()
        if parsed_date and date(2019, 1, 1) <= parsed_date <= date(2024, 12, 31)
        else None
    )


def build_reference_tables(files: Sequence[ParsedFile]) -> dict[str, dict[str, list]]:
    """Return each table's expected values keyed by bronze column name, with dates normalized."""
    tables = {}
    for table in {file.table for file in files}:
        table_files = [file for file in files if file.table == table]
        rows = [
            dict(zip(names, record))
            for file in table_files
            for names in [file.names]
            for record in file.records
        ]
        tables[table] = {
            name: [
                normalize_date(row.get(name)) if name == "DATE" else row.get(name)
                for row in rows
            ]
            for name in {name for file in table_files for name in file.names}
        }
    return tables


def _split_header_and_records(
    path: str, rows: Iterable[list[str]], delimiter: str, sheet: list[list] | None
) -> ParsedFile:
    header, *data_rows = filter(None, rows)
    padded_rows = [
        row + [""] * (len(header) - len(row))
        for row in data_rows
        if len(row) <= len(header)
    ]
    records = [
        [None if value in NULL_MARKERS else value for value in row]
        for row in padded_rows
    ]
    skipped = {
        row_num: row
        for row_num, row in enumerate(data_rows, 1)
        if len(row) > len(header)
    }
    return ParsedFile(path, header, records, delimiter, sheet, skipped)


def _read_first_sheet(content: bytes) -> list[list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node: minidom.Node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    def parse_cell(cell: minidom.Element) -> object:
        cell_type = cell.getAttribute("t")
        text = get_text(cell)
        if cell_type:
            return (
                shared_strings[int(text)]
                if cell_type == "s"
                else text == "1" if cell_type == "b" else text
            )
        return (
            EXCEL_EPOCH + timedelta(seconds=round(float(text) * 86_400))
            if cell.getAttribute("s")
            else float(text)
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = [
        {
            ord(cell.getAttribute("r")[0]) - 65: parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements(f"xl/{first_sheet_path}", "row")
    ]
    n_columns = 1 + max(column for row in rows for column in row)
    return [[row.get(column) for column in range(n_columns)] for row in rows]

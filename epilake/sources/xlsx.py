"""Decompress XLSX sheets and parse their XML into cell strings, the only ingestion steps with no Spark built-in."""

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from typing import IO, NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Single-character cell type codes.
TEXT, NUMBER, BOOLEAN, TIME = "tnbd"

# A row holds its cell values in column order and their type codes.
Row = tuple[list[str | None], str]
EMPTY_ROW: Row = ([], "")

# Exceptions raised when reading a corrupt or invalid workbook.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

# Defined by the XLSX format: built-in date/time format IDs, the epochs of both date systems, and sheet size limits.
_TIME_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_ORIGIN_1900 = datetime(1899, 12, 30)
_ORIGIN_1904 = datetime(1904, 1, 1)
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

# Range of date serials within years 1 to 9999 in both date systems. Values outside it are read as numbers.
_LEAST_SERIAL = -693_593
_GREATEST_SERIAL = 2_957_003

_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_SHEET_DATA_START = re.compile(rb"<(\w+:|)sheetData\s*(/?)>")
_ROW_NUMBER = re.compile(rb"""<(?:\w+:)?row\b(?:[^>]*?\sr=["'](\d+))?""")
_CELL_COLUMN = re.compile(rb"""<(?:\w+:)?c\b(?:[^>]*?\sr=["']([A-Z]+))?""")
_SHARED_STRING_INDEX = re.compile(rb"""t=["']s["'][^>]*>\s*<(?:\w+:)?v>(\d+)""")


class Piece(NamedTuple):
    """Consecutive sheet rows as a standalone XML document, with the metadata needed to parse them."""

    xml: bytes
    rows_before: int
    shared_texts: list[tuple[str, str]]
    time_styles: list[str]
    is_1904: bool


def split_first_sheet(workbook: IO[bytes], chunk_bytes: int) -> Iterator[Piece]:
    """Split the first sheet on row boundaries into one or more chunks of about ``chunk_bytes`` of XML."""
    archive = ZipFile(workbook)
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    root = ElementTree.fromstring(archive.read(workbook_path))
    part_paths = _read_relationships(archive, workbook_path)
    sheet_attrs = {
        name.rpartition("}")[2]: value
        for name, value in root.findall("{*}sheets/{*}sheet")[0].items()
    }
    is_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in root.iterfind("{*}workbookPr")
    )
    time_styles = (
        _read_time_styles(archive.read(part_paths["styles"]))
        if "styles" in part_paths
        else []
    )
    shared_strings = (
        list(_read_shared_strings(archive.open(part_paths["sharedStrings"])))
        if "sharedStrings" in part_paths
        else []
    )

    sheet = archive.open(part_paths[sheet_attrs["id"]])
    prologue, ns_prefix, is_empty, buffer = _SHEET_DATA_START.split(
        sheet.read(max(chunk_bytes, 2**20)), maxsplit=1
    )
    row_end_tag = b"</%srow>" % ns_prefix
    data_end_tag = b"</%ssheetData>" % ns_prefix

    def build_chunk(rows_xml: bytes, row_offset: int) -> Piece:
        rows_xml = b"" if is_empty else rows_xml.partition(data_end_tag)[0]
        xml = b"%s<%ssheetData>%s%s</%sworksheet>" % (
            prologue,
            ns_prefix,
            rows_xml,
            data_end_tag,
            ns_prefix,
        )
        used_strings = [
            (index.decode(), shared_strings[int(index)])
            for index in dict.fromkeys(_SHARED_STRING_INDEX.findall(rows_xml))
        ]
        return Piece(xml, row_offset, used_strings, time_styles, is_1904)

    row_offset = 0
    while data := sheet.read(chunk_bytes):
        rows_xml, separator, buffer = buffer.rpartition(row_end_tag)
        if separator:
            yield build_chunk(rows_xml + row_end_tag, row_offset)
            row_offset = _last_row_number(rows_xml, b"<%srow" % ns_prefix, row_offset)
        buffer += data
    yield build_chunk(buffer, row_offset)


def read_chunk(chunk: Piece) -> Iterator[Row]:
    """Yield each row of a chunk, filling gaps in the row numbers with empty rows."""
    shared_strings = dict(chunk.shared_texts)
    column_index = cache(_column_index)
    epoch_by_style = dict.fromkeys(
        chunk.time_styles, _ORIGIN_1904 if chunk.is_1904 else _ORIGIN_1900
    )
    sheet = ElementTree.fromstring(chunk.xml)
    row_tag, value_tag = (
        sheet.tag.removesuffix("worksheet") + name for name in ("row", "v")
    )

    def read_cell(cell: ElementTree.Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell)), TEXT
        if not text or cell_type == "e":
            return None, TEXT
        if cell_type == "n":
            return _parse_number_or_time(text, epoch_by_style.get(cell.get("s", "0")))
        if cell_type == "b":
            return "true" if text in ("1", "true") else "false", BOOLEAN
        if cell_type == "d":
            return (
                datetime.fromisoformat(text)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds"),
                TIME,
            )
        return shared_strings[text] if cell_type == "s" else text, TEXT

    def read_row(row: ElementTree.Element) -> Row:
        values, kinds, column = [], "", -1
        for cell in row:
            cell_ref = cell.get("r")
            column = (
                column_index(cell_ref.rstrip("0123456789")) if cell_ref else column + 1
            )
            text, kind = read_cell(cell)
            if text is None:
                continue
            if n_skipped := column - len(values):
                values += [None] * n_skipped
                kinds += TEXT * n_skipped
            values.append(text)
            kinds += kind
        return values, kinds

    prev_row_number = chunk.rows_before
    for row in sheet.iter(row_tag):
        row_number = int(row.get("r", prev_row_number + 1))
        if not prev_row_number < row_number <= _MAX_ROWS:
            raise ValueError(f"Row {row_number} is out of place")
        yield from [EMPTY_ROW] * (row_number - prev_row_number - 1)
        yield read_row(row)
        prev_row_number = row_number


def max_column_count(chunk: Piece) -> int:
    """Return an upper bound on a chunk's column count, using only its cell references."""
    columns = set(_CELL_COLUMN.findall(chunk.xml))
    return max(
        (
            _column_index(letters.decode()) + 1 if letters else _MAX_COLUMNS
            for letters in columns
        ),
        default=0,
    )


def _last_row_number(rows_xml: bytes, row_start_tag: bytes, row_offset: int) -> int:
    """Return the last row's number from its optional ``r`` attribute, falling back to counting rows."""
    if explicit_number := _ROW_NUMBER.findall(rows_xml, rows_xml.rindex(row_start_tag))[
        -1
    ]:
        return int(explicit_number)
    for explicit_number in _ROW_NUMBER.findall(rows_xml):
        row_offset = int(explicit_number or row_offset + 1)
    return row_offset


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part_path)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(directory, relationship.attrib["Target"])
        ).lstrip("/")
        if path in archive.namelist():
            paths[relationship.attrib["Id"]] = paths[
                posixpath.basename(relationship.attrib["Type"])
            ] = path
    return paths


def _read_shared_strings(xml: IO[bytes]) -> Iterator[str]:
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith("}si"):
            yield _parse_rich_text(element)
            element.clear()


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return an element's plain text, concatenating rich text runs and ignoring phonetic hints."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        [_parse_rich_text(child) for child in item if child.tag.endswith(("}t", "}r"))]
    )


def _read_time_styles(xml: bytes) -> list[str]:
    styles = ElementTree.fromstring(xml)
    is_time = dict.fromkeys(map(str, _TIME_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_time[custom_format.get("numFmtId")] = any(
            letter in placeholders for letter in "ymdhs"
        )
    return [
        str(i)
        for i, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_time.get(style.get("numFmtId"))
    ]


def _parse_number_or_time(text: str, epoch: datetime | None) -> tuple[str, str]:
    if epoch and _LEAST_SERIAL <= float(text) <= _GREATEST_SERIAL:
        return (epoch + timedelta(seconds=(float(text) * 86_400 + 0.5) // 1)).isoformat(
            " "
        ), TIME
    return repr(float(text)) if "E" in text or "e" in text else text, NUMBER


def _column_index(letters: str) -> int:
    index = (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )
    if not 0 <= index < _MAX_COLUMNS:
        raise ValueError(f"Column {letters} is out of range")
    return index

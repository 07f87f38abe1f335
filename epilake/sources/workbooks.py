"""Read Excel workbooks on the executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from io import BytesIO
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epilake.functions.delimited import NULL_MARKERS
from epilake.session import register_modules_by_value
from epilake.sources import xlsx
from epilake.sources.landing import has_workbook_extension
from epilake.storage.files import arrow_location

register_modules_by_value(__name__, xlsx.__name__, arrow_location.__module__)

# Sheets are split into chunks of about CHUNK_BYTES of XML. Small workbooks barely exceed that, so they are not split.
CHUNK_BYTES = 2**20
SMALL_WORKBOOK_BYTES = 2**16

_STRING_LIST_TYPE = pa.list_(pa.string())
_FILE_FIELDS = {
    "file_path": pa.string(),
    "table_name": pa.string(),
    "content": pa.binary(),
    "header": _STRING_LIST_TYPE,
}
_CHUNK_TYPES = (
    pa.binary(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    _STRING_LIST_TYPE,
    pa.bool_(),
)
_ROW_TYPE = pa.struct({"values": _STRING_LIST_TYPE, "kinds": pa.string()})

# A part is either a whole file or a sheet chunk. Each part is parsed into one block.
_PART_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {
        "large_source": pa.string(),
        "piece": pa.struct(zip(xlsx.Piece._fields, _CHUNK_TYPES)),
    }
)
_BLOCK_SCHEMA = pa.schema(
    _FILE_FIELDS | {"first_row": pa.int64(), "rows": pa.list_(_ROW_TYPE)}
)


def read_workbook_blocks(files_df: DataFrame) -> DataFrame:
    """Parse each workbook into blocks of ``rows``, with their ``header`` and ``first_row``.

    A workbook that fails to open is returned as a single row with its ``content`` intact, to be parsed as text.

    Only decompression must run in a single task. Large sheets are chunked while streaming, then chunks and small
    workbooks are rebalanced for the far more expensive parsing step, so one large workbook does not cause a straggler.
    """
    return _flat_map(
        _flat_map(_select_workbooks(files_df), _cut_file, _PART_SCHEMA).hint(
            "rebalance"
        ),
        _read_part,
        _BLOCK_SCHEMA,
    )


def read_workbook_headers(files_df: DataFrame) -> DataFrame:
    """Return one block per workbook, with its full ``header`` and at most the first populated row in ``rows``."""
    return _flat_map(_select_workbooks(files_df), _read_heading, _BLOCK_SCHEMA)


def text_files_as_blocks(files_df: DataFrame) -> DataFrame:
    """Convert text files to the block schema without using a Python worker."""
    is_text = F.col("file_format") == "text"
    block_schema = from_arrow_schema(_BLOCK_SCHEMA)
    defaults = {"header": None, "first_row": 1, "rows": None}
    default_columns = {
        name: F.lit(value).cast(block_schema[name].dataType)
        for name, value in defaults.items()
    }
    # A large file's content is truncated and may end in the middle of a multibyte character.
    head = F.when(
        F.isnotnull("large_source"),
        F.make_valid_utf8(F.col("content").cast("string")).cast("binary"),
    )
    # Spark may evaluate downstream expressions before the filter, and they would fail on binary workbook content.
    content = F.when(is_text, F.coalesce(head, "content"))
    return (
        files_df.where(is_text)
        .withColumns({"content": content, **default_columns})
        .select(*_BLOCK_SCHEMA.names)
    )


def _select_workbooks(files_df: DataFrame) -> DataFrame:
    # The extension filter lets Spark skip other files without reading them.
    workbooks_df = files_df.where(
        has_workbook_extension() & (F.col("file_format") == "workbook")
    )
    return workbooks_df.select("file_path", "table_name", "content", "large_source")


def _flat_map(
    df: DataFrame,
    convert: Callable[[dict], Iterator[tuple[dict, int]]],
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map rows with ``convert``, which yields each output row with a size estimate used to limit batch size."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row, n_bytes in chain.from_iterable(map(convert, batch.to_pylist())):
                buffer.append(row)
                buffered_bytes += n_bytes
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(convert_batches, from_arrow_schema(schema))


def _cut_file(file: dict) -> Iterator[tuple[dict, int]]:
    """Split a large workbook into chunks that each include the header. Yield a small workbook unchanged.

    Sheets with a single header cell are not split either: they may contain delimited lines, which can only be
    numbered after those with too many fields are dropped.
    """
    chunks = (
        _open_first_sheet(file) if len(file["content"]) > SMALL_WORKBOOK_BYTES else None
    )
    if chunks is not None:
        with _wrap_read_errors(file):
            first_chunk = next(chunks)
            raw_header, _ = next(xlsx.read_chunk(first_chunk), xlsx.EMPTY_ROW)
            if len(raw_header) > 1:
                for chunk in chain([first_chunk], chunks):
                    yield file | {
                        "content": None,
                        "header": raw_header,
                        "piece": chunk,
                    }, len(chunk.xml)
                return
    yield file, len(file["content"])


def _read_part(part: dict) -> Iterator[tuple[dict, int]]:
    chunks = [xlsx.Piece(**part["piece"])] if part["piece"] else _open_first_sheet(part)
    if chunks is None:
        yield part | {"first_row": 1}, len(part["content"])
        return

    rows, n_bytes = [], 0
    with _wrap_read_errors(part):
        for chunk in chunks:
            rows.extend(xlsx.read_chunk(chunk))
            n_bytes += len(chunk.xml)

    raw_header, row_offset = part["header"] or [], (
        part["piece"]["rows_before"] if part["piece"] else 0
    )
    if rows and not row_offset:
        raw_header, _ = rows.pop(0)
    n_unnamed_columns = max((len(values) for values, _ in rows), default=0) - len(
        raw_header
    )
    header = [name or "" for name in raw_header] + [""] * n_unnamed_columns
    yield part | {
        "content": None,
        "header": header,
        "first_row": max(row_offset, 1),
        "rows": rows,
    }, n_bytes


def _read_heading(file: dict) -> Iterator[tuple[dict, int]]:
    """Read the header, including unnamed columns that hold data. Rows are parsed only while they could affect it."""
    chunks = _open_first_sheet(file)
    if chunks is None:
        yield file, len(file["content"])
        return

    raw_header, sample_rows, n_columns = None, [], 0

    def is_header_complete(max_columns: int) -> bool:
        return (
            raw_header is not None
            and n_columns >= max_columns
            and (n_columns > 1 or bool(sample_rows))
        )

    with _wrap_read_errors(file):
        for chunk in chunks:
            max_columns, rows = xlsx.max_column_count(chunk), xlsx.read_chunk(chunk)
            while not is_header_complete(max_columns) and (row := next(rows, None)):
                n_columns = max(n_columns, len(row[0]))
                if raw_header is None:
                    raw_header = row[0]
                elif not sample_rows and row[0] and row[0][0] not in NULL_MARKERS:
                    sample_rows = [row]
    header = [name or "" for name in raw_header or []]
    yield file | {
        "content": None,
        "header": header + [""] * (n_columns - len(header)),
        "rows": sample_rows,
    }, 64 * n_columns


def _open_first_sheet(file: dict) -> Iterator[xlsx.Piece] | None:
    """Return the chunks of the first sheet, or ``None`` if a fully loaded file is not a valid workbook."""
    if file["large_source"]:
        file_system, path = arrow_location(file["large_source"])
        return xlsx.split_first_sheet(file_system.open_input_file(path), CHUNK_BYTES)
    chunks = xlsx.split_first_sheet(BytesIO(file["content"]), CHUNK_BYTES)
    try:
        return chain([next(chunks)], chunks)
    except xlsx.READ_ERRORS:
        return None


@contextmanager
def _wrap_read_errors(file: dict) -> Iterator[None]:
    try:
        yield
    except xlsx.READ_ERRORS as error:
        raise ValueError(f"Cannot read {file['file_path']}: {error!r}") from error

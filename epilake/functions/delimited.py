"""Parsing for delimited text whose delimiter and field count vary by row, which Spark's CSV reader does not support.

A quote is special only at the start of a field. An unclosed quote is treated as a literal, so it cannot consume
subsequent records. All patterns are possessive, so they run in linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported delimiters, in priority order.
DELIMITERS = (",", ";", "\t", "|")

# Strings that represent missing values in source data.
NULL_MARKERS = (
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
)

# In these patterns, %1$s is the delimiter and %2$d is the number of delimiters in the header.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^%1$s\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:[%1$s]{_FIELD})*+"
_MAX_WIDTH_RECORD = (
    rf"(?:({_FIELD}(?:[%1$s]{_FIELD}){{0,%2$d}}+)|{_RECORD})(?:\r?\n|\z)"
)
_PLAIN_FIELD = '(?:"[^"%1$s]*+")?+[^"%1$s]*+'
_PLAIN_RECORD = rf"^{_PLAIN_FIELD}(?:[%1$s]{_PLAIN_FIELD})*+\z"
_DELIMITED_FIELD = rf"[%1$s]((?:{_QUOTED})?+[^%1$s]*+)"
_UNTERMINATED_RECORD = rf'^(?:(?:{_QUOTED}|(?!"))[^%1$s]*+[%1$s])*+"{_INSIDE_QUOTES}\z'
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"(.*)'
_ANY_DELIMITER = "".join(DELIMITERS)


def validate_utf8(text: Column, file_path: Column) -> Column:
    """Return the text unchanged if it is valid UTF-8; otherwise fail the job with an error naming the file."""
    decode_error = F.raise_error(
        F.format_string(
            "Cannot read %s: it is neither a workbook nor UTF-8 text", file_path
        )
    )
    return F.when(~F.is_valid_utf8(text), decode_error).otherwise(text)


def decode_text(content: Column, file_path: Column) -> Column:
    """Decode file content, stripping the BOM, leading empty lines and a trailing CR from a truncated line ending."""
    return F.regexp_replace(
        validate_utf8(content.cast("string"), file_path),
        r"^\x{FEFF}?(?:\r?\n)*+|\r\z",
        "",
    )


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line has an unescaped (not doubled) quote, which could open or close a field."""
    return F.replace(line, F.lit('""')).contains('"')


def ends_inside_quotes(line: Column, delimiter: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return F.regexp_instr(line, F.format_string(_UNTERMINATED_RECORD, delimiter)) > 0


def sniff_delimiter(text: Column) -> Column:
    """Return the most frequent delimiter outside quotes in the first line."""
    first_line = F.regexp_extract(
        text, "^" + _RECORD.replace("%1$s", _ANY_DELIMITER), 0
    )
    unquoted = F.regexp_replace(first_line, f"(?<![^{_ANY_DELIMITER}]){_QUOTED}", "")
    candidates = F.transform(
        F.lit(list(DELIMITERS)),
        lambda delimiter, priority: F.struct(
            F.length(F.replace(unquoted, delimiter)),
            priority,
            delimiter.alias("delimiter"),
        ),
    )
    return F.array_min(candidates)["delimiter"]


def find_preferred_delimiter(text: Column) -> Column:
    """Return the highest-priority delimiter found anywhere in the text, or null."""
    return F.get(
        F.filter(F.lit(list(DELIMITERS)), lambda delimiter: text.contains(delimiter)), 0
    )


def first_record(text: Column, delimiter: Column) -> Column:
    """Extract the first record, which may contain multiline quoted fields."""
    return F.regexp_substr(text, F.format_string("^" + _RECORD, delimiter))


def extract_valid_records(text: Column, delimiter: Column, width: Column) -> Column:
    """Extract records in order, skipping empty lines and records with more than ``width`` fields."""
    return F.array_remove(
        F.regexp_extract_all(
            text, F.format_string(_MAX_WIDTH_RECORD, delimiter, width - 1), 1
        ),
        "",
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Uses a plain split if no value contains a delimiter or quote."""
    is_plain = ~record.contains('"') | (
        F.regexp_instr(record, F.format_string(_PLAIN_RECORD, delimiter)) > 0
    )
    plain_fields = F.split(
        F.replace(record, F.lit('"')), F.concat(F.lit("\\"), delimiter)
    )
    raw_fields = F.regexp_extract_all(
        F.concat(delimiter, record), F.format_string(_DELIMITED_FIELD, delimiter), 1
    )
    return F.when(is_plain, plain_fields).otherwise(F.transform(raw_fields, _unquote))


def missing_to_null(value: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when(~value.isin(*NULL_MARKERS), value)


def _unquote(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    is_quoted = field.startswith('"') & field.rlike(_QUOTED_FIELD)
    return F.when(
        is_quoted, F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    ).otherwise(field)

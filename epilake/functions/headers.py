"""Normalisation of source headers into warehouse-safe column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum name length excluding any suffix, default for unnamed columns, and prefix for names starting with a digit.
MAX_NAME_LENGTH = 240
UNNAMED = "c_col"
DIGIT_PREFIX = "c_"

_WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"


def staged_name(header: Column) -> Column:
    """Trim whitespace from a header, lower-case it and replace each space with ``_``."""
    trimmed = F.regexp_replace(header, rf"^{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")
    return F.translate(F.lower(trimmed), " ", "_")


def safe_name(header: Column) -> Column:
    """Sanitise a header to upper-case ASCII letters, digits and single underscores, starting with a letter."""
    cleaned = F.btrim(
        F.regexp_replace(staged_name(header), "[^a-z0-9]+", "_"), F.lit("_")
    )
    identifier = F.regexp_replace(
        F.regexp_replace(cleaned, r"^\z", UNNAMED), "^(?=[0-9])", DIGIT_PREFIX
    )
    return F.upper(F.substring(identifier, 1, MAX_NAME_LENGTH))


def bronze_names(headers: Column) -> Column:
    """Sanitise an array of headers. Duplicate names get the first available suffix: _2, _3 and so on."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(2), F.size(acc) + 1), lambda n: F.concat_ws("_", name, n)
        )
        unique_name = F.when(
            F.array_contains(acc, name), F.array_except(candidates, acc)[0]
        ).otherwise(name)
        return F.array_append(acc, unique_name)

    return F.aggregate(
        F.transform(headers, safe_name),
        F.array().cast("array<string>"),
        append_unique_name,
    )

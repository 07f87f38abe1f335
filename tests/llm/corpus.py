"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "pha",
    "gen",
    "wer",
    "cal",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "node root group digest sketch count hash line version row deleted first term position start end offset length "
    "label draw n_bytes part pivot radius shard block rank kept component_id _salt"
).split()


def words(seed: object, n_words: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(words(seed, n_words))


def replace_words(text: str, seed: object, n_words: int) -> str:
    """Replace ``n_words`` randomly chosen words in ``text``."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(repr(seed)).sample(range(len(tokens)), n_words),
        words(seed, n_words),
    ):
        tokens[index] = f"{word}x"
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with up to three partitions, using Arrow to avoid starting a Python worker."""
    schema = pa.schema(columns.items())
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    ).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus null columns named like the operators' internal columns."""
    return with_clashing_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a null string column for each name in ``CLASHING_COLUMNS``."""
    return rows.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit(None).cast("string")))


def read_source_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a source Parquet table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

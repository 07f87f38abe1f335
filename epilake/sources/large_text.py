"""Read text files that are too large for one task as parallel input splits.

Spark splits text files at newlines, but a newline inside quotes is not a record boundary, and a task cannot
tell whether its split starts inside quotes. The quote state is therefore resolved in three steps:

1. Within each split, compute every line's state for both initial states: outside quotes and inside quotes.
2. Reduce each split to one row and scan the file's splits in order to resolve their actual initial states.
3. Select each line's values for the resolved state and concatenate the lines into blocks of complete records.

Each block is then parsed exactly like a small file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epilake.functions.delimited import (
    validate_utf8,
    ends_inside_quotes,
    has_unescaped_quote,
)
from epilake.operators.joins import broadcast_if_small, join_skewed
from epilake.sources.listing import input_file_path, strip_uri_prefix
from epilake.storage import files
from epilake.storage.scratch import materialize

BLOCK_RECORDS = 1_000

_SPLIT_KEY = ["source", "split"]

# A line or split starts either outside quotes ("closed") or inside quotes ("open").
_INITIAL_QUOTE_STATES = ("closed", "open")


def read_text_blocks(layouts: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Split files at record boundaries into ``file_path``, ``block_no`` and ``text`` rows. Block 0 has the header.

    ``layouts`` is a materialized table with ``file_path``, ``large_source`` and ``delimiter`` for each of ``paths``.
    """
    line_states = materialize(_with_quote_states(_read_lines(layouts, paths)), "lines")
    resolved_lines = join_skewed(
        line_states, _resolve_split_states(line_states), _SPLIT_KEY
    )

    line_no = F.col("line_id") + F.col("line_shift")
    # A field still open after the last quote character is unterminated. Stop it from consuming the rest of the file.
    unterminated_offset = F.when(
        _select_by_initial_state("continues"), line_no - F.col("last_quote_line")
    )
    record_no = (
        F.col("records_before")
        + _select_by_initial_state("ends")
        + F.greatest(unterminated_offset, F.lit(0))
    )
    lines = resolved_lines.filter(
        _select_by_initial_state("continues") | _is_non_empty_line()
    ).select(
        F.col("source").alias("file_path"),
        F.floor(record_no / BLOCK_RECORDS).alias("block_no"),
        F.struct(line_no, "text").alias("line"),
    )
    text = F.concat(
        F.array_join(F.sort_array(F.collect_list("line"))["text"], "\n"), F.lit("\n")
    )
    return lines.groupBy("file_path", "block_no").agg(text.alias("text"))


def _read_lines(layouts: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both initial quote states."""
    raw_lines = layouts.sparkSession.read.text(
        list(map(files.literal_path, paths)), lineSep="\n"
    ).select(
        input_file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        "value",
    )
    file_lookup = layouts.select(
        strip_uri_prefix(F.col("large_source")).alias("path"), "file_path", "delimiter"
    )
    text = F.col("text")
    delimiter = F.col("delimiter")
    has_quote = F.col("has_quote")
    lines = raw_lines.join(broadcast_if_small(file_lookup), "path").withColumnRenamed(
        "file_path", "source"
    )
    lines = lines.withColumn("text", validate_utf8(F.col("value"), F.col("source")))
    return lines.withColumn("has_quote", has_unescaped_quote(text)).select(
        *_SPLIT_KEY,
        "line_id",
        "text",
        "has_quote",
        (has_quote & ends_inside_quotes(text, delimiter)).alias("open_if_closed"),
        (~has_quote | ends_inside_quotes(F.concat(F.lit('"'), text), delimiter)).alias(
            "open_if_open"
        ),
    )


def _is_non_empty_line() -> Column:
    return ~F.col("text").isin("", "\r")


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's start and end quote states and preceding record count, for both initial states of its split."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_id")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    state_columns = {}
    for state in _INITIAL_QUOTE_STATES:
        is_open = F.col(f"open_if_{state}")
        state_columns[f"ends_if_{state}"] = F.count_if(
            ~is_open & _is_non_empty_line()
        ).over(preceding_window)
        state_columns[f"continues_if_{state}"] = F.lag(
            is_open, default=state == "open"
        ).over(split_window)
    return lines.withColumns(_cumulative_quote_states(split_window)).withColumns(
        state_columns
    )


def _resolve_split_states(line_states: DataFrame) -> DataFrame:
    """Return one row per split with its initial quote state and its line and record offsets within the file."""
    splits = line_states.groupBy(*_SPLIT_KEY).agg(
        *(
            F.max_by(f"open_if_{state}", "line_id").alias(f"open_if_{state}")
            for state in _INITIAL_QUOTE_STATES
        ),
        *(
            F.count_if(~F.col(f"open_if_{state}") & _is_non_empty_line()).alias(
                f"ends_if_{state}"
            )
            for state in _INITIAL_QUOTE_STATES
        ),
        F.count("*").alias("n_lines"),
        F.max("line_id").alias("last_id"),
        F.max(F.when(F.col("has_quote"), F.col("line_id"))).alias("last_quote_id"),
    )
    file_window = Window.partitionBy("source").orderBy("split")
    resolved_splits = splits.withColumns(
        _cumulative_quote_states(file_window)
    ).withColumns(
        {
            "enters_open": F.lag("open_if_closed", default=False).over(file_window),
            "line_shift": F.sum("n_lines").over(file_window) - F.col("last_id"),
        }
    )
    return resolved_splits.select(
        *_SPLIT_KEY,
        "enters_open",
        "line_shift",
        (
            F.sum(_select_by_initial_state("ends")).over(file_window)
            - _select_by_initial_state("ends")
        ).alias("records_before"),
        F.max(F.col("last_quote_id") + F.col("line_shift"))
        .over(Window.partitionBy("source"))
        .alias("last_quote_line"),
    )


def _cumulative_quote_states(window: WindowSpec) -> dict[str, Column]:
    """Compute the cumulative quote state through the current row, for both initial states.

    Each row preserves the state, toggles it, or resets it to a constant. The state after a row is therefore the last
    reset value (or the initial state if there was no reset), inverted once for each toggle since then.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_closed = F.col("open_if_closed")
    if_open = F.col("open_if_open")
    toggle_parity = F.count_if(if_closed & ~if_open).over(running_window) % 2 == 1
    base_state = F.last(
        F.when(if_closed == if_open, if_closed != toggle_parity), ignorenulls=True
    ).over(running_window)
    return {
        "open_if_closed": F.coalesce(base_state, F.lit(False)) != toggle_parity,
        "open_if_open": F.coalesce(base_state, F.lit(True)) != toggle_parity,
    }


def _select_by_initial_state(prefix: str) -> Column:
    """Select ``<prefix>_if_open`` or ``<prefix>_if_closed`` based on the split's resolved initial state."""
    return F.when(F.col("enters_open"), F.col(f"{prefix}_if_open")).otherwise(
        F.col(f"{prefix}_if_closed")
    )

"""Exact (code, date) filters that avoid shuffling large tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.operators.joins import join_salted
from epilake.storage.scratch import materialize

# Maximum number of bitmap words to broadcast. Each word covers 64 consecutive days for one code.
MAX_BROADCAST_WORDS = 2_000_000

# Approximate storage overhead per code, in words.
_WORDS_PER_CODE = 3

# Day number used for null dates, outside the valid date range.
_MISSING_DAY_SENTINEL = 2**31


@dataclass(frozen=True)
class DaySet:
    """A set of (code, date) pairs, given by the two columns of ``days``. Matching is null-safe.

    ``calendars`` holds a bitmap per code with one bit per day, which is far cheaper to broadcast than rows. If the
    bitmaps still exceed the broadcast limit, ``calendars`` is ``None`` and filtering falls back to a shuffle join.
    """

    days: DataFrame
    calendars: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        code_col: str,
        date_col: str,
        max_words: int = MAX_BROADCAST_WORDS,
    ) -> "DaySet":
        """Build a set from a materialized DataFrame, which may contain duplicate pairs."""
        word_idx, mask = _bitmap_position(date_col)
        words = df.groupBy(F.col(code_col).alias("_code"), word_idx.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        bitmap = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
        bitmaps = materialize(
            words.groupBy("_code").agg(bitmap.alias("_calendar")), "calendars"
        )
        (n_words,) = bitmaps.agg(F.sum(F.size("_calendar") + _WORDS_PER_CODE)).first()
        return cls(
            df.select(code_col, date_col),
            bitmaps if (n_words or 0) <= max_words else None,
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose (code, date) pair is in the set."""
        return self._join(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose (code, date) pair is not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        code_col, date_col = self.days.columns
        if self.calendars is None:
            return join_salted(df, self.days.distinct(), [code_col, date_col], how)
        word_idx, mask = _bitmap_position(date_col)
        is_set = F.try_element_at("_calendar", word_idx).bitwiseAND(mask) != 0
        return df.join(
            F.broadcast(self.calendars),
            F.col(code_col).eqNullSafe(F.col("_code")) & is_set,
            how,
        )


def _bitmap_position(date_col: str) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a date."""
    epoch_day = F.coalesce(
        F.unix_date(date_col).cast("long"), F.lit(_MISSING_DAY_SENTINEL)
    )
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), epoch_day.bitwiseAND(63).cast("int")
    )
    return F.shiftright(epoch_day, 6), mask

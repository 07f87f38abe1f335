"""Case reporting delays per country, used to estimate how many recent days in a chart are still incomplete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_REPORT_TABLE = "case_first_reports"

# On-time delivery thresholds, in days after the record's date.
DEADLINES = (0, 3, 7)


def compute_delivery_delay_stats(reports: DataFrame) -> DataFrame:
    """Compute each country's row count, median, p95 and maximum delay in days, and on-time share per deadline.

    ``reports`` holds silver case rows with ``received_at``. Negative delays are clamped to zero. Rows are
    pre-aggregated by delay, so the percentile state is bounded by the date range rather than by a country's row count.
    """
    delay = F.greatest(F.datediff(F.col("received_at").cast("date"), "date"), F.lit(0))
    count = F.col("count")
    delay_counts = reports.groupBy("iso_code", delay.alias("delay")).count()
    on_time_counts = {
        days: F.sum(F.when(F.col("delay") <= days, count).otherwise(0))
        for days in DEADLINES
    }
    return delay_counts.groupBy("iso_code").agg(
        F.sum(count).alias("n_rows"),
        F.percentile("delay", 0.5, count).alias("median_delay_days"),
        F.percentile("delay", 0.95, count).alias("p95_delay_days"),
        F.max("delay").alias("max_delay_days"),
        *(
            (n_on_time / F.sum(count)).alias(f"share_within_{days}d")
            for days, n_on_time in on_time_counts.items()
        ),
    )

"""Per-file reconciliation of record counts from landing to silver, to detect silent data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.plans.bronze import to_typed_table
from epilake.plans.fact import DAY_KEY
from epilake.plans.silver import CASES, PANELS, ROW_CHECKS
from epilake.sources.landing import classify_files
from epilake.sources.records import read_records

RECONCILIATION_TABLE = "reconciliation"


def reconcile(landing_df: DataFrame) -> DataFrame:
    """Return total, overlong and loaded record counts per file, plus silver validation counts for panel files.

    An overlong record has more fields than the header. Each loaded record is counted under the first silver check it
    fails, or in ``n_silver`` if it passes them all. Counts that do not apply to a file are null.
    """
    files_df = classify_files(landing_df)
    records_df = read_records(
        files_df.filter("accepted"), keep_overlong=True, numbered=False
    )
    flagged_df = records_df.withColumn(
        "is_loaded", F.size("values") <= F.size("header")
    )
    keys_df = to_typed_table(
        flagged_df, dict.fromkeys(DAY_KEY, "string"), carry=["file_path", "is_loaded"]
    )
    # All panels share the same row checks, so those of the cases table apply to each of them.
    validated_df = keys_df.withColumn("reason", CASES.reject_reason(keys_df))

    is_loaded = F.col("is_loaded")
    reason = F.col("reason")
    common_filters = {
        "n_records": F.lit(True),
        "n_overlong": ~is_loaded,
        "n_bronze": is_loaded,
    }
    panel_filters = {
        f"n_{check}": is_loaded & (reason == check) for check in ROW_CHECKS
    }
    panel_filters["n_silver"] = is_loaded & reason.isNull()
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in (common_filters | panel_filters).items()
    ]
    counts_df = validated_df.groupBy("file_path").agg(*count_exprs)

    is_panel = F.col("table_name").isin([panel.source.upper() for panel in PANELS])
    scopes = dict.fromkeys(common_filters, F.col("accepted")) | dict.fromkeys(
        panel_filters, is_panel
    )
    report_df = files_df.select("file_path", "accepted", "table_name").join(
        counts_df, "file_path", "left"
    )
    return report_df.withColumns(
        {
            name: F.when(scope, F.coalesce(name, F.lit(0)))
            for name, scope in scopes.items()
        }
    )

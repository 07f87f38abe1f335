"""Read and parse country metadata feed responses, which are JSON arrays of nested country records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.numbers import number_from_text

PAYLOAD_TABLE = "country_payloads"

# Only these ten fields are parsed; other payload fields are ignored. Numbers may arrive as strings.
RECORD_SCHEMA = """
    cca3 string, name struct<common: string, official: string>, region string, subregion string,
    capital array<string>, area string, latlng array<string>, languages map<string, string>,
    currencies map<string, string>, population string
"""

HTTP_OK = 200


def read_feed_files(spark: SparkSession, location: str) -> DataFrame:
    """Read saved response bodies, one per file, as payloads. The file modification time is used as ``fetched_at``."""
    return (
        spark.read.format("binaryFile")
        .load(location)
        .select(
            F.xxhash64("path").alias("payload_id"),
            F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
                "fetched_at"
            ),
            F.lit(HTTP_OK).alias("http_status"),
            F.regexp_replace(F.col("content").cast("string"), r"^\x{FEFF}", "").alias(
                "body"
            ),
        )
    )


def parse_country_records(payloads: DataFrame) -> DataFrame:
    """Flatten each record that has a country code into a row with ``payload_id``, ``fetched_at`` and ``record_no``.

    Records are parsed individually, so a malformed record or field does not affect the others.
    """
    raw_records = payloads.filter(F.col("http_status") == HTTP_OK).select(
        "payload_id",
        "fetched_at",
        F.posexplode(_parse_json_array(F.col("body"))).alias("record_no", "record"),
    )
    lineage_columns = ("payload_id", "fetched_at", "record_no")
    records = raw_records.select(
        *lineage_columns, F.inline(F.array(F.from_json("record", RECORD_SCHEMA)))
    )
    return records.filter(F.col("cca3").isNotNull()).select(
        *lineage_columns,
        F.upper("cca3").alias("iso_code"),
        F.col("name.common").alias("country_name"),
        F.col("name.official").alias("official_name"),
        "region",
        "subregion",
        F.get("capital", 0).alias("capital"),
        number_from_text(F.col("area")).alias("area"),
        number_from_text(F.get("latlng", 0)).alias("lat"),
        number_from_text(F.get("latlng", 1)).alias("lon"),
        F.array_join(F.map_values("languages"), ",").alias("languages"),
        F.array_join(F.map_keys("currencies"), ",").alias("currencies"),
        number_from_text(F.col("population")).alias("population_api"),
    )


def find_unusable_payloads(payloads: DataFrame) -> DataFrame:
    """Return failed or unparseable responses with their HTTP status and the failure reason in ``problem``."""
    failure_reason = (
        F.when(F.col("http_status") != HTTP_OK, "error_status")
        .when(F.col("body").isNull(), "no_body")
        .when(_parse_json_array(F.col("body")).isNull(), "not_a_json_array")
    )
    classified = payloads.select(
        "payload_id", "fetched_at", "http_status", failure_reason.alias("problem")
    )
    return classified.filter(F.col("problem").isNotNull())


def _parse_json_array(body: Column) -> Column:
    # from_json ignores trailing content after an array. Parsing the sentinel field confirms there is none.
    wrapped = F.concat(F.lit('{"items":'), body, F.lit(',"complete":true}'))
    parsed = F.from_json(
        wrapped, "items array<string>, complete boolean", {"allowSingleQuotes": "false"}
    )
    return F.get(F.filter(F.array(parsed), lambda document: document["complete"]), 0)[
        "items"
    ]

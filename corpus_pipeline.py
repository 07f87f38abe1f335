"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.decontamination import drop_contaminated
from epilake.llm.line_dedup import delete_repeated_runs
from epilake.llm.near_dedup import drop_near_duplicates
from epilake.llm.queries import THRESHOLD, packed_pieces, toxicity_model
from epilake.llm.toxicity import drop_toxic
from epilake.sources.tables import TableFolder
from epilake.storage.scratch import materialize, unique_name


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Each full text is scored independently, so duplicate rows get the same result. Null or empty text contributes no
    features, and a score equal to the threshold counts as toxic.
    """
    return drop_toxic(docs, toxicity_model(TableFolder(spark, sf_dir)), THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines and recompute ``n_chars``. Drop a document only if this removes all of its words.

    The occurrence with the smallest id is kept. Rows with null or empty text or a null id are unchanged, and duplicate
    rows get the same edits.
    """
    deleted_col = unique_name("deleted_lines")
    has_deletions = F.size(deleted_col) > 0
    n_chars = F.when(has_deletions, F.length("text")).otherwise(F.col("n_chars"))
    cleaned = delete_repeated_runs(docs, column=deleted_col).filter(
        ~has_deletions | F.col("text").rlike(r"\S")
    )
    return cleaned.withColumn("n_chars", n_chars).drop(deleted_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles).

    Null and empty texts never match and are kept. Duplicate rows collapse to one, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``.

    Null and empty texts are kept, duplicate rows get the same result, and rows with a null id are dropped.
    """
    return drop_contaminated(docs, TableFolder(spark, sf_dir).read("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk.

    Every row is packed. Null or empty text yields only the EOS token, and long text is split into full sequences plus
    a remainder.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Every stage processes text without truncation and returns no rows for empty input. Nulls in other columns have no
    effect. The filter stages pass extra columns through unchanged, regardless of name, and packing ignores them.
    """
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

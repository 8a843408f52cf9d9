"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage handles
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from peerloom.functions.scratch import materialize
from peerloom.llm.boilerplate import remove_boilerplate
from peerloom.llm.decontamination import find_leaks, split_items
from peerloom.llm.jobs import build_packing_plan, read_table, read_texts
from peerloom.llm.near_duplicates import drop_near_duplicates
from peerloom.llm.quality_rules import QualityThresholds, evaluate_quality


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return (
        evaluate_quality(_with_row_struct(docs, "text", "lang"))
        .where("kept")
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines from all but the first document containing them, and update `n_chars`.

    Copies of a syndicated article keep their shared lines; otherwise only their differences would remain and
    the next stage would not detect them as duplicates. Documents that the removal leaves below the minimum
    word count are dropped. Null and empty texts have no lines and are kept. Duplicate rows get the same result.
    """
    input_df = _with_row_struct(docs, "doc_id", "text", "source")
    cleaned = remove_boilerplate(input_df, keep_first=True, spare_copies=True)
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    has_min_words = col("text").rlike(
        rf"\A(?:\s*+\S++){{{QualityThresholds().min_words}}}"
    )
    return (
        cleaned.where((col("n_removed_lines") == 0) | has_min_words)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest id in each group.

    Null texts and texts without words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    benchmark_items = split_items(read_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(_with_row_struct(docs, "text"), benchmark_items)
        .where("NOT contaminated")
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Null texts are treated as empty. Duplicate rows are each packed.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def _with_row_struct(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's required columns, plus a `row` struct that protects all columns from being overwritten."""
    return docs.select(*required_columns, struct("*").alias("row"))

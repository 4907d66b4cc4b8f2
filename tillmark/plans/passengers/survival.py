"""Clean passenger records, derive grouping columns and compute survival rates by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tillmark.functions.numbers import truncate_to_tens
from tillmark.functions.sql import select_columns
from tillmark.functions.text import extract_title, recode
from tillmark.operators.cleaning import fill_group_median, nullify_missing_values
from tillmark.operators.profiling import missing_profile, value_counts
from tillmark.operators.rates import build_rate_table
from tillmark.plans.passengers.load import passenger_csv_load
from tillmark.runtime import run_concurrently, resolve_output_folder
from tillmark.sources.csv_lines import STATUS_OK, LINE_KEY
from tillmark.sources.published import store
from tillmark.sources.tables import read_table

# Titles frequent enough to get their own category.
COMMON_TITLES = ["Mr", "Miss", "Mrs", "Master"]
# Grouping columns for each table in the survival report.
REPORT_GROUPINGS = [
    [],
    ["sex"],
    ["pclass"],
    ["age_group"],
    ["sex", "pclass"],
    ["sex", "age_group"],
    ["sex", "age_group", "pclass"],
    ["sex", "has_fam"],
    ["sex", "title_group"],
]
HAS_PORT = "embarked != ''"
# Exactly one sibling or spouse, and exactly one parent or child, aboard.
HAS_FAMILY = "sib_sp = 1 AND parch = 1"
SURVIVAL_COLUMNS = [
    "positives AS survivors",
    "negatives AS deceased",
    "total AS passenger_count",
    "pct_of_total",
    "pct_of_positives AS pct_of_survivors",
    "pct_of_negatives AS pct_of_deceased",
    "rate AS survival_rate",
]


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Drop the sparse `cabin` column, impute the median age by sex and class, then drop rows without a port."""
    nullified = nullify_missing_values(passengers.drop("cabin"), columns=["age"])
    return fill_group_median(nullified, "age", ["sex", "pclass"]).where(HAS_PORT)


def with_group_columns(
    passengers: DataFrame, family_condition: str = HAS_FAMILY
) -> DataFrame:
    """Add `age_group`, `has_fam` (1 where `family_condition` holds, else 0), `title` and `title_group`."""
    title = extract_title("full_name")
    return passengers.withColumns(
        {
            "age_group": truncate_to_tens("age"),
            "has_fam": expr(f"if({family_condition}, 1, 0)"),
            "title": title,
            "title_group": recode(
                title, dict(zip(COMMON_TITLES, COMMON_TITLES)), default="Other"
            ),
        }
    )


def build_survival_tables(
    passengers: DataFrame, groupings: list[list[str]] = REPORT_GROUPINGS
) -> DataFrame:
    """Compute survival counts and percentages for multiple groupings in a single aggregation."""

    def build_grouping_struct(columns: list[str]) -> str:
        values_expr = (
            " || '|' || ".join(f"string({name})" for name in columns) or "'all'"
        )
        return f"struct('{'|'.join(columns) or 'all'}' AS grouped_by, {values_expr} AS group_values)"

    exploded = passengers.selectExpr(
        "survived", f"inline(array({', '.join(map(build_grouping_struct, groupings))}))"
    )
    rates = build_rate_table(
        exploded, ["group_values"], "survived", within=["grouped_by"]
    )
    return rates.selectExpr("grouped_by", "group_values", *SURVIVAL_COLUMNS)


def passenger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers with a port, dropping `cabin` and imputing missing ages with the median by sex and class."""
    return clean_passengers(read_table(spark, data_dir, "passengers"))


def passenger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age decade, family flag, title and title group of each cleaned passenger."""
    passengers = with_group_columns(passenger_clean(spark, data_dir))
    return select_columns(
        passengers, ["passenger_id", "age_group", "has_fam", "title", "title_group"]
    )


def common_titles(
    spark: SparkSession, data_dir: str, above_pct: float = 4
) -> DataFrame:
    """Return titles held by more than `above_pct` percent of passengers with an embarkation port."""
    titles = (
        read_table(spark, data_dir, "passengers")
        .where(HAS_PORT)
        .select(extract_title("full_name").alias("title"))
    )
    return value_counts(titles, "title", above_pct).withColumnRenamed(
        "count", "passenger_count"
    )


def high_survival_groups(
    spark: SparkSession, data_dir: str, above_count: int = 5, above_rate: float = 80
) -> DataFrame:
    """Return (sex, age decade, class) groups above the size and survival rate thresholds, highest rate first."""
    group_cols = ["sex", "age_group", "pclass"]
    rates = build_rate_table(
        with_group_columns(passenger_clean(spark, data_dir)), group_cols, "survived"
    )
    high_survival = rates.where(
        f"total > {above_count} AND rate > {above_rate}"
    ).orderBy(desc("rate"), *group_cols)
    return high_survival.selectExpr(*group_cols, *SURVIVAL_COLUMNS)


def passenger_survival_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Build nine survival tables from raw passenger files, and write the loaded data and its missing-value profile."""
    output_dir = resolve_output_folder(spark, output_dir)
    return build_load_report(
        passenger_csv_load(spark, data_dir, output_dir, csv_path), output_dir
    )


def build_load_report(loaded_df: DataFrame, output_dir: str) -> DataFrame:
    """Build survival tables from the valid rows of a load, and write their missing-value profile."""
    spark = loaded_df.sparkSession
    valid_df = loaded_df.where(col("status") == STATUS_OK).drop(*LINE_KEY, "status")
    cleaned, _ = run_concurrently(
        spark,
        lambda: clean_passengers(valid_df),
        lambda: store(
            missing_profile(valid_df), f"{output_dir}/passenger_missing_values"
        ),
    )
    return build_survival_tables(with_group_columns(cleaned))

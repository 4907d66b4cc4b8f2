"""Input table schemas, readers and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillmark.runtime import run_concurrently

TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "tickets": """db_key int, bus_dat date, doc_id bigint, str_id string, sta_id string, svc_lins int,
        cust_no string, ticket_date_calc date, tkt_dt timestamp_ntz""",
    "card_payments": """db_key int, bus_dat date, doc_id bigint, pmt_seq_no int, str_id string,
        ticket_date_calc date, tkt_dt timestamp_ntz, cr_card_no_msk string, cr_card_nam string""",
    "ticket_lines": """db_key int, bus_dat date, doc_id bigint, lin_seq_no int, lin_typ string, str_id string,
        item_no string, max_category string, subcat_cod string, qty_sold decimal(18,4), qty_numer decimal(18,4),
        qty_denom decimal(18,4), gross_ext_prc decimal(18,2), ext_prc decimal(18,2), ticket_date_calc date""",
    "station_lookup": "db_key int, str_id string, sta_id string, seq int",
    "pos_stations": "pos_station_key bigint, db_key int, bk_pos_station_id string, seq int, station_group string",
    "outlet_lookup": "db_key int, cp_store_id string, cp_category string, sales_outlet_key bigint",
    "sales_outlets": "sales_outlet_key bigint, sales_outlet_name string, sales_outlet_type string, store_key bigint",
    "stores": "store_key bigint, store_location string",
    "passengers": """passenger_id bigint, survived int, pclass int, full_name string, sex string, age double,
        sib_sp int, parch int, cabin string, embarked string""",
    "patients": """patient_id bigint, pregnancies int, glucose int, bp int, skin int, insulin int, bmi double,
        ped double, age int, diagnosis int""",
    "passenger_csv": TEXT_LINES_SCHEMA,
    "patient_csv": TEXT_LINES_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of table `name`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(input_dir)


class Tables(dict[str, DataFrame]):
    """Input tables keyed by name. Tables not passed in `overrides` are read from `data_dir` on first access."""

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        super().__init__(overrides)
        self.spark = spark
        self.data_dir = data_dir
        self._row_counts: dict[DataFrame, int] = {}

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_table(self.spark, self.data_dir, name))

    def row_count(self, name: str) -> int:
        """Return a table's row count, caching the result."""
        if self[name] not in self._row_counts:
            self._row_counts[self[name]] = self[name].count()
        return self._row_counts[self[name]]


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise ValueError if a declared column is missing from the files or has the wrong type.

    Spark would otherwise silently read a missing column as null.
    """

    def find_schema_errors(name: str) -> list[str]:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in read_table(spark, data_dir, name).dtypes
            if actual_types.get(column) != expected_type
        ]

    errors_by_table = run_concurrently(
        spark, *(lambda name=name: find_schema_errors(name) for name in table_names)
    )
    if any(errors_by_table):
        raise ValueError(
            "; ".join(
                error for table_errors in errors_by_table for error in table_errors
            )
        )

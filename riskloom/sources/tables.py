"""Readers and writers of the business tables.

Every reader takes the folder (or file) to read as an argument and applies a
declared schema.  ``transactions`` turns a NaN ``Amount`` into NULL on the
way in: in Spark ``NaN > 0`` is true, so a NaN would otherwise count as a
debit and poison every sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import schemas

#: The largest feature or weight list that may be brought to the Spark driver.
MAX_SCHEMA_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def amount_nan_as_null(df: DataFrame, column: str = "Amount") -> DataFrame:
    """Replace NaN by NULL in a floating column, keeping the column order."""
    cleaned = F.when(F.isnan(F.col(column)), F.lit(None).cast("double")).otherwise(F.col(column))
    return df.withColumn(column, cleaned)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed exactly as delivered (NaN amounts kept)."""
    return read_parquet(spark, table_path(data_dir, "transactions"), schemas.TRANSACTIONS)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed with the declared schema and NaN amounts as NULL."""
    return amount_nan_as_null(raw_transactions(spark, data_dir))


def _csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """The text of each declared transaction column; empty fields and columns that the file lacks are NULL."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).option("multiLine", True).csv(path)
    return raw.select(*[(F.nullif(F.col(f"`{c}`"), F.lit("")) if c in raw.columns else F.lit(None).cast("string")).alias(c)
                        for c in schemas.TRANSACTION_COLUMNS])


def _typed(field) -> Column:
    """A text field as its declared type; NULL if it holds no such value."""
    if field.dataType.typeName() == "timestamp":
        return F.try_to_timestamp(F.col(field.name))
    value = F.col(field.name).try_cast(field.dataType)
    return F.when(~F.isnan(value), value) if field.dataType.typeName() == "double" else value


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the feed with a header, typed by the declared schema.

    Columns are matched by header name; the timestamp is parsed as ISO-8601.
    Unknown columns are ignored, and absent ones and unreadable values become
    NULL.  Quoted fields may hold line breaks, so each file is read by one task:
    deliver a large feed as many files.
    """
    return _csv_fields(spark, path).select(*[_typed(f).alias(f.name) for f in schemas.TRANSACTIONS.fields])


def load_transactions_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the CSV feed as a typed Parquet table and report how well each column could be read.

    Returns column, n_rows, n_read, n_missing (empty fields) and n_unreadable
    (fields that hold no value of the column's type), counted while the table is
    written.
    """
    counted = Observation("csv")
    fields = schemas.TRANSACTIONS.fields
    both = _csv_fields(spark, path).select("*", *[_typed(f).alias(f"__{f.name}") for f in fields])
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count(f.name).alias(f.name) for f in fields], *[F.count(f"__{f.name}").alias(f"__{f.name}") for f in fields]]
    both.observe(counted, *counts).select(*[F.col(f"__{f.name}").alias(f.name) for f in fields]).write.parquet(out)
    n = counted.get
    rows = [(f.name, n["rows"], n[f"__{f.name}"], n["rows"] - n[f.name], n[f.name] - n[f"__{f.name}"]) for f in fields]
    return spark.createDataFrame(rows, "column string, n_rows bigint, n_read bigint, n_missing bigint, n_unreadable bigint")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "score_requests"), schemas.SCORE_REQUESTS)


def credit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "credit_outcomes"), schemas.CREDIT_OUTCOMES)


@dataclass(frozen=True)
class RequestField:
    name: str
    position: int
    kind: str          # 'double' or 'bigint'
    required: bool
    default: float | None


def request_fields(spark: SparkSession, data_dir: str) -> list[RequestField]:
    """The model's input schema, ordered by position.

    This is a schema table (one row per feature), so it is brought to the
    driver; its size is checked before collecting.
    """
    df = read_parquet(spark, table_path(data_dir, "request_fields"), schemas.REQUEST_FIELDS)
    rows = df.orderBy("position").limit(MAX_SCHEMA_ROWS + 1).collect()
    if len(rows) > MAX_SCHEMA_ROWS:
        raise ValueError("request_fields is too large to be a schema table")
    return [RequestField(r.field, r.position, r.kind, bool(r.required), r.default_value) for r in rows]


def model_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "model_weights"), schemas.MODEL_WEIGHTS)


def model_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the stored linear models, a list as small as the number of models."""
    rows = model_weights_table(spark, data_dir).select("model_id").distinct().limit(MAX_SCHEMA_ROWS + 1).collect()
    if len(rows) > MAX_SCHEMA_ROWS:
        raise ValueError("model_weights holds too many models")
    return sorted(r.model_id for r in rows)


def model_weights(spark: SparkSession, data_dir: str, model_id: str) -> dict[str, float]:
    """Coefficients of one stored linear model, feature name to weight.

    Rows that repeat (model_id, feature) are copies, so they are de-duplicated.
    The weight list is model-sized and checked before it is collected.
    """
    df = (model_weights_table(spark, data_dir)
          .filter(F.col("model_id") == model_id)
          .select("feature", "weight").distinct())
    rows = df.limit(MAX_SCHEMA_ROWS + 1).collect()
    if len(rows) > MAX_SCHEMA_ROWS:
        raise ValueError(f"model {model_id} has too many weights to be a linear model")
    if not rows:
        raise ValueError(f"no weights stored for model {model_id}")
    return {r.feature: float(r.weight) for r in rows}


#: CSV options that keep text exactly as it is (Spark's writer trims white
#: space by default), double the quotes in it and write instants with their offset.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Rows in a CSV file, at most: a file whose fields may hold line breaks is read by one task.
CSV_FILE_ROWS = 500_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a table; CSV output carries a header, keeps column order and text, and is cut into files of bounded length."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_features(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written customer table back with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)

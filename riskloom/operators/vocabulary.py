"""Count columns learned from the feed: one for each category and channel value.

The list of columns is learned once, when a model is fitted, and stored with the
model.  Later tables are built from the stored list, so a value that appears
afterwards adds no column until the model is fitted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat

#: Columns whose values become count columns, by the prefix of these.
SOURCES = {"Cat_": "ProductCategory", "Ch_": "ChannelId"}
#: Values that can become columns of one table, at most.
MOST_COLUMNS = 5000


def exact_names(spark: SparkSession) -> SparkSession:
    """A session that tells column names apart by case, which values that differ by case only need."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def column_usage(txn: DataFrame) -> DataFrame:
    """(column, n, n_customers): the count column of every value, the rows that hold it and their customers.

    Rows without a customer and missing values don't count.  Values are taken
    exactly as they are written.
    """
    cells = F.array(*[F.struct(F.lit(p).alias("prefix"), F.col(c).alias("value")) for p, c in SOURCES.items()])
    values = txn.where(F.col(feat.KEY).isNotNull()).select(feat.KEY, F.inline(cells)).where("value is not null")
    each = values.groupBy("prefix", "value", feat.KEY).agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy(F.concat("prefix", "value").alias("column")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_customers"))


def learn_columns(usage: DataFrame, path: str) -> list[str]:
    """Store the sorted list of count columns; raises ValueError if there are too many values for a table."""
    names = sorted(r["column"] for r in usage.select("column").limit(MOST_COLUMNS + 1).collect())
    if len(names) > MOST_COLUMNS:
        raise ValueError(f"more than {MOST_COLUMNS} distinct values can't become columns")
    usage.sparkSession.createDataFrame(list(enumerate(names)), "position int, column string").coalesce(1).write.parquet(path)
    return names


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    return [r["column"] for r in spark.read.parquet(path).orderBy("position").collect()]


def customer_counts(txn: DataFrame, columns: list[str]) -> DataFrame:
    """One row per customer with the number of transactions behind each count column, 0 where there are none.

    To be written or read back, ``txn`` has to come from a session with :func:`exact_names`.
    """
    def counted(name: str) -> Column:
        prefix = next(p for p in SOURCES if name.startswith(p))
        return F.count_if(F.col(SOURCES[prefix]) == F.lit(name[len(prefix):])).alias(name)

    keyed = txn.where(F.col(feat.KEY).isNotNull()).groupBy(feat.KEY)
    return keyed.agg(*[counted(c) for c in columns]) if columns else keyed.agg(F.count(F.lit(1)).alias("n")).drop("n")


def compare_columns(usage: DataFrame, model_columns: list[str]) -> DataFrame:
    """Which count columns a refitted model would gain and lose, and which model column a new one resembles.

    ``same_as`` is the first model column whose value is equal but for case and
    spaces at its ends.
    """
    own = usage.sparkSession.createDataFrame(list(enumerate(model_columns)), "position int, column string")

    def plain(name: Column) -> Column:
        cuts = [F.when(name.startswith(p), F.concat(F.lit(p), F.lower(F.trim(F.substring(name, len(p) + 1, 1 << 30))))) for p in SOURCES]
        return F.coalesce(*cuts)

    alike = own.groupBy(plain(F.col("column")).alias("plain")).agg(F.min_by("column", "position").alias("alike"))
    both = (usage.withColumn("in_data", F.lit(True)).join(F.broadcast(own.withColumn("in_model", F.lit(True))), "column", "full")
            .withColumn("plain", plain(F.col("column"))).join(F.broadcast(alike), "plain", "left"))
    return both.select("column", F.coalesce("in_data", F.lit(False)).alias("in_data"), F.coalesce("in_model", F.lit(False)).alias("in_model"),
                       F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
                       F.when(F.col("in_model").isNull(), F.col("alike")).alias("same_as"))

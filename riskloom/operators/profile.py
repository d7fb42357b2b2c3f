"""Exploratory profile of a table: shape, missing values, distributions, time patterns.

Every chart of the exploratory notebook is returned as the table behind it.
All counts are partially aggregated before their shuffle; global one-row
results are single aggregates; rankings are taken over the already
aggregated (value, n) rows, whose size is the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import materialize
from riskloom.functions import time as tf
from riskloom.functions.stats import ratio
from riskloom.operators.joins import lookup_join
from riskloom.operators.quantiles import exact_quantiles

TS = "TransactionStartTime"
#: Hashes of keys that one task of :func:`conflicting_versions` counts, about.
HASHES_PER_TASK = 200_000


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _stack(one_row: DataFrame, items: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per item (a bounded unpivot)."""
    structs = [F.struct(F.lit(key).alias(names[0]), *[v.alias(n) for v, n in zip(vals, names[1:])])
               for key, vals in items]
    return one_row.select(F.inline(F.array(*structs)))


def column_kinds(df: DataFrame) -> DataFrame:
    """position, column, kind: 'numeric' for integers and floats, 'string' for text, else 'other'."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, T.NumericType):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "string"
        else:
            kind = "other"
        rows.append((i, f.name, kind))
    return df.sparkSession.createDataFrame(rows, "position int, column string, kind string")


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Keep only the numeric or only the string columns, in table order."""
    wanted = T.NumericType if kind == "numeric" else T.StringType
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, wanted)])


def table_overview(df: DataFrame) -> DataFrame:
    """column, type, non_null, rows: one aggregate over the table, then unpivoted."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(~_missing(df, c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    items = [(c, [F.lit(df.schema[c].dataType.simpleString()), F.col(f"__nn{i}"), F.col("__rows")])
             for i, c in enumerate(cols)]
    return _stack(agg, items, ["column", "type", "non_null", "rows"])


def null_counts(df: DataFrame) -> DataFrame:
    """column, nulls: rows where the value is NULL (or NaN in a float column)."""
    cols = df.columns
    agg = df.agg(*[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)])
    return _stack(agg, [(c, [F.col(f"__m{i}")]) for i, c in enumerate(cols)], ["column", "nulls"])


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per numeric column."""
    spark = df.sparkSession
    agg = df.agg(*[F.struct(
        F.count(F.col(c)).alias("count"), F.avg(F.col(c).cast("double")).alias("mean"),
        F.stddev_samp(F.col(c).cast("double")).alias("std"),
        F.min(F.col(c)).cast("double").alias("min"), F.max(F.col(c)).cast("double").alias("max"),
    ).alias(c) for c in cols]).first()
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        s = agg[c]
        q = qs.get(c, [None, None, None])
        rows.append((c, int(s["count"]), s["mean"], s["std"], s["min"], q[0], q[1], q[2], s["max"]))
    schema = ("column string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    return spark.createDataFrame(rows, schema)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n, rank): rows per non-null value, rank 1 = most frequent, ties by value.

    The ranking window runs over the aggregated (value, n) rows only, one
    row per distinct value.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return counts.select(col, "n", F.row_number().over(w).cast("int").alias("rank"))


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """(rank, value, n) of the k most frequent non-null values, ties by value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, "n")


def most_common(df: DataFrame, col: str | Column, name: str) -> DataFrame:
    """One row: the most frequent non-null value (ties to the smallest) and its count."""
    c = F.col(col) if isinstance(col, str) else col
    counts = (df.select(c.alias(name)).filter(F.col(name).isNotNull())
              .groupBy(name).agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col(name).asc()).limit(1)


def preview(df: DataFrame, order_by: list[Column], n: int = 5) -> DataFrame:
    """The first n rows in a stated order, numbered row_no 1..n."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias("row_no"), *df.columns)


def time_parts(txn: DataFrame, ts: str = TS) -> DataFrame:
    """Adds TransactionHour, TransactionMonth and the English TransactionDay (UTC)."""
    return txn.withColumns({
        "TransactionHour": tf.utc_hour(ts),
        "TransactionMonth": tf.utc_month(ts).cast("int"),
        "TransactionDay": tf.utc_weekday_name(ts),
    })


def volume_by_hour(txn: DataFrame, ts: str = TS) -> DataFrame:
    spark = txn.sparkSession
    counts = (txn.filter(F.col(ts).isNotNull()).groupBy(tf.utc_hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    spine = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (spine.join(F.broadcast(counts), "hour", "left")
            .select("hour", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def volume_by_weekday(txn: DataFrame, ts: str = TS) -> DataFrame:
    spark = txn.sparkSession
    counts = (txn.filter(F.col(ts).isNotNull()).groupBy(tf.utc_weekday_pos(ts).alias("pos"))
              .agg(F.count(F.lit(1)).alias("n")))
    spine = spark.createDataFrame(list(enumerate(tf.WEEKDAYS, start=1)), "pos int, day string")
    return (spine.join(F.broadcast(counts), "pos", "left")
            .select("pos", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def daily_counts(txn: DataFrame, ts: str = TS) -> DataFrame:
    """(day, n) for the UTC days that have rows."""
    return (txn.filter(F.col(ts).isNotNull()).groupBy(tf.utc_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def daily_volume(txn: DataFrame, ts: str = TS) -> DataFrame:
    """(day, n) for every day from the first to the last, empty days as 0.

    The day spine is generated from the two end dates; it grows with the
    span in days, not with the rows.
    """
    counts = daily_counts(txn, ts)
    ends = counts.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = ends.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    return (spine.join(counts, "day", "left")
            .select("day", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def debit_credit_counts(txn: DataFrame) -> DataFrame:
    a = F.col("Amount")
    return txn.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(a > 0).alias("n_debits"),
        F.count_if(a < 0).alias("n_credits"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("debit_sum"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0.0)).alias("credit_sum"),
    )


def negative_share(txn: DataFrame) -> DataFrame:
    """Percentage of all rows (null amounts included) with a negative amount."""
    agg = txn.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Amount") < 0).alias("n_negative"))
    return agg.select("n_rows", "n_negative",
                      ratio(F.col("n_negative") * F.lit(100.0), F.col("n_rows")).alias("negative_pct"))


def key_insights(txn: DataFrame) -> DataFrame:
    """One row: customers, mean rows per customer, top category, credit share, peak hour."""
    head = txn.agg(
        F.count_distinct("CustomerId").alias("n_customers"),
        F.count("CustomerId").alias("keyed_rows"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Amount") < 0).alias("n_negative"),
    )
    top_cat = most_common(txn, "ProductCategory", "v").select("v").scalar()
    peak = most_common(txn.filter(F.col(TS).isNotNull()), tf.utc_hour(TS), "v").select("v").scalar()
    return head.select(
        F.col("n_customers").cast("long"),
        ratio(F.col("keyed_rows"), F.col("n_customers")).alias("mean_tx_per_customer"),
        top_cat.alias("top_category"),
        ratio(F.col("n_negative") * F.lit(100.0), F.col("n_rows")).alias("negative_pct"),
        peak.cast("int").alias("peak_hour"),
    )


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the outlier count of one column."""
    spark = df.sparkSession
    q = exact_quantiles(df, [col], [0.25, 0.5, 0.75]).get(col)
    schema = ("n bigint, q1 double, median double, q3 double, iqr double, "
              "whisker_lo double, whisker_hi double, n_outliers bigint")
    if q is None:
        return spark.createDataFrame([(0, None, None, None, None, None, None, 0)], schema)
    q1, med, q3 = q
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    return vals.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"),
        F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("whisker_hi"),
        F.count_if((F.col("x") < lo_f) | (F.col("x") > hi_f)).cast("long").alias("n_outliers"),
    )


def frequencies(txn: DataFrame, values: dict[str, Column], always: dict[str, list[str]]) -> DataFrame:
    """(section, item, n, rank) of the values of several expressions, from one scan and one grouped count.

    Items that ``always`` names are listed even if no row has them.  Rank 1 is the
    most frequent item of a section, ties by item.
    """
    cells = F.array(*[F.struct(F.lit(s).alias("section"), c.cast("string").alias("item")) for s, c in values.items()])
    seen = txn.select(F.inline(cells)).where("item is not null").groupBy("section", "item").agg(F.count(F.lit(1)).alias("n"))
    spine = txn.sparkSession.createDataFrame([(s, i, 0) for s, items in always.items() for i in items], "section string, item string, n bigint")
    ranked = Window.partitionBy("section").orderBy(F.desc("n"), "item")
    return (seen.unionByName(spine).groupBy("section", "item").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(ranked)))


def _repeated(hashes: DataFrame) -> DataFrame:
    """The values of the one column of ``hashes`` that more than one row has.

    Each batch of some thousand rows is counted by itself first, so that a value
    repeated a huge number of times doesn't fill one task.  The number of tasks
    after that follows the number of rows, so that none has to hold many values.
    """
    name = hashes.columns[0]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(name, use_threads=False).aggregate([([], "count_all")])
            yield from groups.select([name, "count_all"]).to_batches()

    tasks = -(-hashes.count() // HASHES_PER_TASK) or 1
    some = hashes.mapInArrow(counted, f"{name} long, count_all long").repartition(tasks, name)
    return some.groupBy(name).agg(F.sum("count_all").alias("n")).where("n > 1").select(name)


def conflicting_versions(df: DataFrame, key: str, amount: str) -> DataFrame:
    """One row per key whose rows are not all copies: rows, versions, changed columns, range of ``amount``.

    Most keys have a single row.  They are left out first, by a count that reads
    only the key, so that whole rows are shuffled and sorted only for the others.
    The count goes by a hash of the key, which null has as well; single rows whose
    keys share a hash stay in and drop out at the end.
    Copies are counted before the rows of a key meet, so a row repeated many
    times costs one row per task.
    """
    hashed = df.withColumn("__hash", F.xxhash64(key))
    repeated = materialize(_repeated(hashed.select("__hash")))
    suspects = lookup_join(hashed, repeated, "__hash", "left_semi").drop("__hash")
    versions = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    others = [c for c in df.columns if c != key]

    def differs(c: str) -> Column:
        mixed = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return mixed | ~F.min(c).eqNullSafe(F.max(c))

    number = F.when(~F.isnan(amount), F.col(amount))
    found = versions.groupBy(key).agg(
        F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others])).alias("changed"),
        F.min(number).alias("min_amount"), F.max(number).alias("max_amount"))
    return found.where("n_versions > 1")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(a, b, r): pairwise-complete Pearson correlation of every ordered pair.

    One aggregate computes the co-moments of each unordered pair; r is NULL
    when either side is constant or fewer than two rows remain, and the
    diagonal is exactly 1 when defined.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        if a == b:
            aggs.append(F.regr_sxx(x, x).alias(f"sxx{i}"))
            continue
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}")]
    one = df.agg(*aggs)
    items = []
    for i, (a, b) in enumerate(pairs):
        # a positive spread on both sides needs at least two complete rows
        if a == b:
            r = F.when(F.col(f"sxx{i}") > 0, F.lit(1.0))
        else:
            defined = (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
            r = F.when(defined, F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        items.append((a, b, r))
        if a != b:
            items.append((b, a, r))
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.cast("double").alias("r")) for a, b, r in items]
    return one.select(F.inline(F.array(*structs)))

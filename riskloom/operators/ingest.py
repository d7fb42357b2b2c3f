"""Loading the raw feed: quarantine of unusable rows, and exact de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.profile import time_parts
from riskloom.sources.tables import amount_nan_as_null

REQUIRED = ["CustomerId", "TransactionStartTime", "Amount"]

#: Different rows that one task of :func:`dedupe` holds in memory, about.
ROWS_PER_TASK = 200_000


def quarantine_reason(raw: DataFrame) -> F.Column:
    """Every reason a raw row cannot feed customer features, or NULL."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in REQUIRED]
    reasons.append(F.when(F.isnan(F.col("Amount")), F.lit("Amount is NaN")))
    joined = F.concat_ws("; ", *reasons)
    return F.when(joined != "", joined)


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with UTC time parts, quarantined raw rows with a reason).

    Accepted plus quarantined rows are exactly the input; text is untouched.
    """
    tagged = raw.withColumn("__reason", quarantine_reason(raw))
    accepted = time_parts(amount_nan_as_null(tagged.filter(F.col("__reason").isNull()).drop("__reason")))
    quarantined = tagged.filter(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return accepted, quarantined


def with_status(raw: DataFrame) -> DataFrame:
    """Every raw row with ``status`` ('accepted' or 'quarantined'), its ``reason``
    (NULL when accepted) and, for accepted rows, the UTC time parts.

    Values are kept as delivered: an accepted row never has a NULL or NaN
    amount, and a quarantined row keeps its NaN so the reason can be checked.
    """
    reason = quarantine_reason(raw)
    ok = reason.isNull()
    extra = ["TransactionHour", "TransactionMonth", "TransactionDay"]
    return time_parts(raw).select(
        *raw.columns, *[F.when(ok, F.col(c)).alias(c) for c in extra], reason.alias("reason"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("status"))


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equals NULL, NaN equals NaN).

    Each batch of some thousand rows drops its own copies first, so even one row
    repeated a huge number of times is reduced before the shuffle.  The number of
    tasks after it follows the number of rows, so that none has to hold many.
    """
    def without_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            yield from pa.Table.from_batches([batch]).group_by(names, use_threads=False).aggregate([]).select(names).to_batches()

    tasks = -(-raw.count() // ROWS_PER_TASK) or 1
    fewer = raw.mapInArrow(without_copies, raw.schema)
    return fewer.withColumn("__hash", F.xxhash64(*raw.columns)).repartition(tasks, "__hash").dropDuplicates().drop("__hash")

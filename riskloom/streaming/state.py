"""Running sums per key in a stored table that later sessions find and continue.

A stream adds each micro-batch as one set of changes: the sums over its own
rows, written to a folder named for the batch.  From time to time, and at the end
of a run, all changes so far are folded into one row per key.  Readers add
up the last folded table and the changes after it.

The table is owned by one stream, whose checkpoint lies beside it.  A batch that
is repeated after a stop overwrites its changes, or is ignored if they are already
folded in, so every row counts once.  Each batch also lists the files it
read, so that a run can refuse to go on if one of them was changed since.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources import tables
from riskloom.streaming.sink import BATCH, read_appended, read_batches, write_batch

#: Batches of a long-running stream after which the changes are folded.
FOLD_EVERY = 50

FILES = "file string, bytes bigint, modified timestamp, n_rows bigint"


def _file() -> Column:
    """The file that a row comes from."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"),
                    F.col("_metadata.file_modification_time").alias("modified"))


@dataclass
class RunningTable:
    """Sums (``parts``: the aggregate over a batch's rows, and how parts of it are put together) by ``key``."""
    spark: SparkSession
    path: str
    key: str
    parts: dict[str, tuple[Column, Callable[[str], Column]]]
    schema: str

    def _folded_to(self) -> int:
        """Last batch in the folded table, -1 if there is none."""
        return read_appended(self.spark, f"{self.path}/folds", "batch bigint").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def _sum_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[merge(name).alias(name) for name, (_, merge) in self.parts.items()])

    def _changes(self) -> tuple[int, DataFrame]:
        done = self._folded_to()
        folded = read_batches(self.spark, f"{self.path}/folded", self.schema).where(F.col(BATCH) == done)
        return done, folded.unionByName(read_batches(self.spark, f"{self.path}/changes", self.schema).where(F.col(BATCH) > done))

    def read(self) -> DataFrame:
        """One row per key with its sums over everything taken in so far; the null key has a row too."""
        return self._sum_up(self._changes()[1])

    def fold(self) -> None:
        """Add all changes to the folded table, which readers use once it is complete."""
        done, rows = self._changes()
        last = read_batches(self.spark, f"{self.path}/changes", self.schema).agg(F.max(BATCH)).first()[0]
        if last is not None and last > done:
            write_batch(self._sum_up(rows.where(F.col(BATCH) <= last)), f"{self.path}/folded", last)
            write_batch(self.spark.createDataFrame([(last,)], "batch bigint"), f"{self.path}/folds", last)

    def files(self) -> DataFrame:
        """The files taken in so far."""
        return read_appended(self.spark, f"{self.path}/files", FILES)

    def refuse_changed(self, feed: DataFrame) -> None:
        """Raise ValueError if files of ``feed``, the stream's table read at once, were changed after they had been counted."""
        now = feed.select(_file().alias("f")).distinct().select("f.*")
        changed = (self.files().alias("was").join(now.alias("now"), "file")
                   .where("was.bytes <> now.bytes or was.modified <> now.modified").select("file").limit(3).collect())
        if changed:
            raise ValueError(f"files were changed after they had been counted: {[r['file'] for r in changed]}")

    def take_in(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start adding the rows of a file stream that aren't counted yet."""
        rows = stream.select("*", _file().alias("__file"))

        def add(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch.groupBy(self.key).agg(*[c.alias(name) for name, (c, _) in self.parts.items()]), f"{self.path}/changes", batch_id)
            write_batch(batch.groupBy("__file").agg(F.count(F.lit(1)).alias("n_rows")).select("__file.*", "n_rows"), f"{self.path}/files", batch_id)
            if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
                self.fold()

        writer = tables.amount_nan_as_null(rows).writeStream.foreachBatch(add).option("checkpointLocation", f"{self.path}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

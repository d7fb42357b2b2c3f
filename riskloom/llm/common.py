"""Shared helpers: stored intermediate tables and hashes of word windows."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import checkpoint_dir

#: Keys that :func:`filter_keys` sends to every executor, at most (32 MB).
BROADCAST_KEYS = 4_000_000
#: Size of the row groups in which :func:`stored` writes long rows.
LONG_ROWS_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _file_by_file(spark: SparkSession) -> SparkSession:
    """A session in which a task reads one file, of up to a gigabyte."""
    own = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        own.conf.set(f"spark.sql.files.{setting}", 1 << 30)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return own


def stored(df: DataFrame, name: str, long_rows: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps scan the written copy, so a lost executor costs no more than
    its own unfinished tasks.  A task holds up to 4,096 rows of a row group at
    a time; ``long_rows`` makes the row groups small, for rows of many kilobytes.
    Each file of long rows is then read by one task, so that what was written
    together stays together.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/riskloom/{name}/{uuid.uuid4().hex[:12]}"
    (df.write.option("parquet.block.size", LONG_ROWS_BYTES) if long_rows else df.write).parquet(path)
    return (_file_by_file(spark) if long_rows else spark).read.schema(df.schema).parquet(path)


def filter_keys(rows: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``rows``, to keep or drop rows of a large table by.

    Up to ``BROADCAST_KEYS`` keys go to every executor, which spares the large
    table a shuffle; more keys are joined by a shuffle.
    """
    keys = stored(rows.select(key).distinct(), "keys")
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_joined(text: str | None, lower: bool = False) -> bytes:
    """The words of a text as UTF-8, one space between them.

    Words end at space, tab, line feed, vertical tab, form feed and carriage
    return only.  ``lower`` lower-cases A-Z and leaves other letters alone.
    """
    data = (text or "").encode("utf-8", "replace")
    return b" ".join((data.lower() if lower else data).split())


def _prefix_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = _tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)], out=sums[1:])
    return sums, inverses


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive words.

    ``data`` comes from :func:`words_joined`.  The result is empty if there
    are fewer words.
    """
    raw = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(raw == 32)
    if not data or len(spaces) + 1 < width:
        return np.empty(0, np.uint64)
    sums, inverses = _prefix_sums(raw)
    starts = np.concatenate(([0], spaces + 1))[:len(spaces) + 2 - width]
    ends = np.concatenate((spaces, [len(raw)]))[width - 1:]
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_and_stem_hashes(data: bytes, stems: tuple[int, ...]) -> np.ndarray:
    """One row per word: hashes of the word and of its first ``stems`` bytes."""
    raw = np.frombuffer(data, np.uint8)
    if not data:
        return np.empty((0, 1 + len(stems)), np.uint64)
    spaces = np.flatnonzero(raw == 32)
    sums, inverses = _prefix_sums(raw)
    starts, ends = np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(raw)]))
    parts = [ends, *(np.minimum(starts + n, ends) for n in stems)]
    return mixed(np.stack([(sums[e] - sums[starts]) * inverses[starts] + np.uint64(i) for i, e in enumerate(parts)], axis=1))

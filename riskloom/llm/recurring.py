"""Keys that several documents share, found in packed form.

Each document yields many 64-bit keys, most of which no other document has.
Map tasks sort their keys into buckets and send each bucket as two byte arrays,
which takes about a third of the space of one row per key.  A bucket's task then
returns only the keys that occur in at least two documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys packed at once by a map task, about.
BATCH_KEYS = 4_000_000
#: Buckets, at least, and text bytes for each further one.
LEAST_BUCKETS = 128
BUCKET_BYTES = 32 << 20

PACKED = "bucket int, keys binary, ids binary"


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets for the keys of ``docs``, in proportion to its text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_BUCKETS, size // BUCKET_BYTES)


def shared_keys(docs: DataFrame, keys_of: Callable[[str | None], np.ndarray], buckets: int, text: str = "text") -> DataFrame:
    """(id, key, n_docs) for every key that at least two ``id`` have.

    ``docs`` has the columns ``id`` (bigint, not null) and ``text``; ``keys_of``
    returns a text's keys as unsigned 64-bit integers.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, size = [], [], 0

        def packed():
            key = np.concatenate(keys)
            owner = np.repeat(np.array([i for i, _ in ids], np.int64), [n for _, n in ids])
            bucket = (key >> np.uint64(33)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.int32), kind="stable")
            key, owner, bucket = key[order], owner[order], bucket[order]
            edges = np.flatnonzero(np.diff(bucket, prepend=buckets))
            ends = np.append(edges[1:], len(bucket))
            return pa.RecordBatch.from_arrays([
                pa.array(bucket[edges].astype(np.int32)), pa.array([key[a:b].tobytes() for a, b in zip(edges, ends, strict=True)], pa.binary()),
                pa.array([owner[a:b].tobytes() for a, b in zip(edges, ends, strict=True)], pa.binary())], ["bucket", "keys", "ids"])

        for batch in batches:
            for i, t in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = np.unique(keys_of(t))
                if len(found):
                    keys.append(found)
                    ids.append((i, len(found)))
                    size += len(found)
                if size >= BATCH_KEYS:
                    yield packed()
                    keys, ids, size = [], [], 0
        if size:
            yield packed()

    def several(table: pa.Table) -> pa.Table:
        key = np.concatenate([np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()])
        owner = np.concatenate([np.frombuffer(k, np.int64) for k in table["ids"].to_pylist()])
        order = np.argsort(key, kind="stable")
        key, owner = key[order], owner[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        count = np.diff(np.append(first, len(key)))
        keep = np.repeat(count > 1, count)
        return pa.table({"id": owner[keep], "key": key[keep].view(np.int64), "n_docs": np.repeat(count, count)[keep].astype(np.int32)})

    return (docs.select("id", F.col(text).alias("text")).mapInArrow(pack, PACKED)
            .groupBy("bucket").applyInArrow(several, "id bigint, key bigint, n_docs int"))

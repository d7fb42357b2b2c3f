"""Remove passages that an earlier document already has, by FM-indexes.

A window of ``width`` words is routed by its minimiser, the smallest hash among
its runs of seven words, so that equal windows meet in one shard however the
documents are spread.  Windows whose minimiser no other document has can't
recur and are left out beforehand.  Each shard joins its pieces of text into one
sequence and builds a compressed FM-index over it: the Burrows-Wheeler
transform in a wavelet tree with rank counts.  The pieces are then streamed
through the index by backward search, and what an earlier document matches over
at least ``width`` words is reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import filter_keys, read_table, stored, window_hashes, words_joined
from riskloom.llm.recurring import bucket_count, shared_keys

WIDTH = 13
RUN = 7


class WaveletTree:
    """Symbols as one bit vector per binary digit, with rank counts every 64 bits."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.n_bits, self.words, self.counts, self.zeros = n_bits, [], [], []
        for level in range(n_bits - 1, -1, -1):
            bits = (symbols >> level & 1).astype(np.uint8)
            words = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            self.words.append(words)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))).astype(np.int32))
            self.zeros.append(int(len(bits) - bits.sum()))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place ``end``."""
        start = np.zeros_like(end)
        for level in range(self.n_bits):
            one = (symbol >> (self.n_bits - 1 - level) & 1).astype(bool)
            a, b = self._ones(level, start), self._ones(level, end)
            start = np.where(one, self.zeros[level] + a, start - a)
            end = np.where(one, self.zeros[level] + b, end - b)
        return end - start

    def _ones(self, level: int, end: np.ndarray) -> np.ndarray:
        word = self.words[level][end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return self.counts[level][end >> 6] + np.bitwise_count(word)


class FMIndex:
    """Backward search over a sequence of symbols from 1 on; 0 separates pieces."""

    def __init__(self, text: np.ndarray, longest: int):
        # Order the suffixes by their first symbols, twice as many each time, as far as patterns reach.
        order, step = text.astype(np.int64), 1
        while step <= longest:
            behind = np.concatenate((order[step:], np.full(min(step, len(order)), -1)))[:len(order)]
            _, order = np.unique(order * (len(text) + int(text.max(initial=0)) + 2) + behind + 1, return_inverse=True)
            step *= 2
        self.suffixes = np.argsort(order, kind="stable")
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.tree = WaveletTree(text[self.suffixes - 1], max(1, int(text.max(initial=0)).bit_length()))

    def search(self, text: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with text[end - length:end], for many patterns at once."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            # A range of one holds only the pattern's own place, which needs no more steps.
            live = np.flatnonzero((lengths >= step) & (high - low > 1))
            if not len(live):
                break
            symbol = text[ends[live] - step]
            low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.tree.rank(symbol, high[live])
        return low, high


def minimisers(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``width`` words the hash and the place of its minimiser."""
    runs = window_hashes(data, RUN)
    if len(runs) < width - RUN + 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(runs, width - RUN + 1)
    places = view.argmin(1) + np.arange(len(view))
    return runs[places], places


def earlier_matches(ids: np.ndarray, pieces: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each piece, which of its windows also occur in a piece with a smaller id.

    Pieces are unique and sorted by id.
    """
    lengths = np.array([len(p) for p in pieces])
    _, codes = np.unique(np.concatenate(pieces), return_inverse=True)
    starts = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(pieces)), lengths + 1)
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[starts + lengths] = False
    text[inside] = codes + 1
    index = FMIndex(text, int(lengths.max()) + 1)
    owners = ids[owner[index.suffixes]]

    def earlier(ends: np.ndarray, sizes: np.ndarray, mine: np.ndarray) -> np.ndarray:
        low, high = index.search(text, ends, sizes)
        found = np.zeros(len(ends), bool)
        some = np.flatnonzero(high - low > 1)
        if len(some):
            ranges, back = np.unique(np.stack((low[some], high[some]), 1), axis=0, return_inverse=True)
            least = np.minimum.reduceat(np.append(owners, np.iinfo(np.int64).max), ranges.ravel())[::2]
            found[some] = least[back.ravel()] < mine[some]
        return found

    whole = earlier(starts + lengths, lengths, ids)
    out = [np.full(n - width + 1, w) for n, w in zip(lengths, whole, strict=True)]
    rest = np.flatnonzero(~whole & (lengths > width))
    if len(rest):
        counts = lengths[rest] - width + 1
        which = np.repeat(rest, counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found = earlier(starts[which] + offset + width, np.full(len(which), width), ids[which])
        for i, part in zip(rest, np.split(found, np.cumsum(counts)[:-1]), strict=True):
            out[i] = part
    return out


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(id, start, length) of windows, in words, that a smaller ``id`` also has.

    ``length`` counts consecutive windows.  ``docs`` has ``id`` and ``text``.
    """
    buckets = bucket_count(docs)
    marks = stored(shared_keys(docs, lambda t: minimisers(words_joined(t), width)[0], buckets)
                   .groupBy("id").agg(F.collect_list("key").alias("keys")), "shared-runs")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, ids, starts, words = [], [], [], []
            for i, t, keys in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["keys"], strict=True):
                data = words_joined(t)
                hashes, places = minimisers(data, width)
                symbols = (window_hashes(data, 1) >> np.uint64(32)).astype("<u4")
                edges = np.flatnonzero(np.diff(places, prepend=-1))
                ends = np.append(edges[1:], len(places))
                known = np.isin(hashes[edges], keys.values.to_numpy().view(np.uint64))
                for a, b in zip(edges[known].tolist(), ends[known].tolist(), strict=True):
                    shard.append(int(hashes[a] >> np.uint64(33)) % buckets)
                    ids.append(i)
                    starts.append(a)
                    words.append(symbols[a:b + width - 1].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()),
                                              pa.array(words, pa.binary())], ["shard", "id", "start", "words"])

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
        seen: dict[bytes, int] = {}
        piece = np.array([seen.setdefault(w, len(seen)) for w in table["words"].to_pylist()])
        first = np.unique(piece, return_index=True)[1]
        windows = earlier_matches(ids[first], [np.frombuffer(w, "<u4") for w in seen], width)
        out: list[tuple[int, int, int]] = []
        for i, s, p in zip(ids.tolist(), starts.tolist(), piece.tolist(), strict=True):
            if i > ids[first[p]]:  # the same piece in an earlier document
                out.append((i, s, len(windows[p])))
            elif windows[p].any():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], windows[p], [0]))))
                out += [(i, s + int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"id": pa.array(columns[0], pa.int64()), "start": pa.array(columns[1], pa.int32()), "length": pa.array(columns[2], pa.int32())})

    marked = docs.select("id", "text").join(filter_keys(marks, "id"), "id", "left_semi")
    pieces = marked.join(marks, "id").mapInArrow(cut, "shard int, id bigint, start int, words binary")
    return pieces.groupBy("shard").applyInArrow(match, "id bigint, start int, length int")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Texts without the words that lie in a window which an earlier document also has.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space.  Windows are compared in the texts as given.  A null
    text is an empty one; a text shorter than ``width`` words stays whole.  Keys
    should be unique: rows with one key count as one document.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, t, spans in zip(*(batch[c].to_pylist() for c in ("id", "text", "spans")), strict=True):
                words = words_joined(t).split()
                gone = np.zeros(len(words) + 1, np.int32)
                for s in spans or ():
                    gone[s["start"]] += 1
                    gone[min(s["start"] + s["length"] + width - 1, len(words))] -= 1
                left = [w for w, g in zip(words, np.cumsum(gone)[:-1].tolist(), strict=True) if not g] if spans else words
                rows.append((i, len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "replace")))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                                             [key, "n_words", "n_removed", "kept"])

    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spans = stored(repeated_spans(named.where("id is not null"), width).groupBy("id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")), "repeated-spans")
    hit = filter_keys(spans, "id")
    # Only texts that lose words travel to their spans.
    untouched = named.join(hit, "id", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    touched = named.join(hit, "id", "left_semi").join(spans, "id")
    return untouched.unionByName(touched).mapInArrow(keep, f"{key} bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without passages of 13 words or more that an earlier document has."""
    return drop_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

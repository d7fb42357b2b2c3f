"""Token-id files: one concatenated id array with Elias-Fano document boundaries.

A corpus is encoded in ascending key order into segments.  A segment holds the
ids of its documents back to back, as little-endian unsigned integers of the
smallest fitting width, and the boundaries between them as an Elias-Fano
sequence: about 2 + log2(ids / documents) bits for each document instead of 64.
Segments are rows of a Parquet table, so that any store that Spark can reach
serves them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import BROADCAST_KEYS, read_table, stored

#: Ids in a segment, about.
SEGMENT_IDS = 1 << 22
#: Letters of the texts that are encoded together, about.
ENCODED_BYTES = 8 << 20
#: Word encodings that a worker remembers.
REMEMBERED = 1_500_000
#: One boundary in this many is also kept in plain, to start a lookup from.
SAMPLE = 256

SEGMENT = ("first_key bigint, partition int, number int, keys array<bigint>, width int, ids binary, "
           "n_ids bigint, low_bits int, low binary, high binary, samples binary")


class EliasFano:
    """A rising sequence of whole numbers in near minimal space.

    The lowest ``low_bits`` bits of each value are stored as they are, the rest
    in unary: value ``i`` sets bit ``(value >> low_bits) + i`` of ``high``.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1
        places = (values >> bits) + np.arange(n)
        high = np.zeros((int(places[-1]) + 1) if n else 0, np.uint8)
        high[places] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<i8").tobytes())

    def _lows(self, first: int, last: int) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.n * self.low_bits)
        return bits.reshape(self.n, self.low_bits)[first:last].astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value ``i``, read from the nearest sample on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(np.frombuffer(self.samples, "<i8")[i // SAMPLE])
        left, at = i % SAMPLE, start
        while True:
            byte = np.frombuffer(self.high, np.uint8, count=min(64, len(self.high) - at // 8), offset=at // 8)
            ones = np.flatnonzero(np.unpackbits(byte, bitorder="little")[at % 8:])
            if left < len(ones):
                place = at + int(ones[left])
                break
            left -= len(ones)
            at = (at // 8 + len(byte)) * 8
        low = 0
        for b in range(self.low_bits):
            bit = i * self.low_bits + b
            low |= (self.low[bit >> 3] >> (bit & 7) & 1) << b
        return (place - i << self.low_bits) | low

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((places - np.arange(self.n)) << self.low_bits) | self._lows(0, self.n)


_SPACE = r"[\t-\r\x1c-\x20\x85\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Where a text can't be cut by :class:`TextEncoder`: white space next to white
#: space, a mark after anything but a letter or digit, and the cut sign itself.
UNCUT = rf"[ \n]{_SPACE}|{_SPACE}[ \n]|[\x1c-\x1f\x00]|[^\pL\pN][.,][ \n]|\A[.,]"


class TextEncoder:
    """Encodes texts with a byte-level tokenizer and remembers its words.

    Such a tokenizer never joins a single space to what stands before it, nor a
    word to the comma or full stop behind it.  A text may therefore be cut there
    and its pieces encoded on their own, each once for many texts.  Texts in
    which these signs stand otherwise are encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as bytes of ``dtype``."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        uncut = np.asarray(pc.match_substring_regex(pa.array(texts, pa.string()), UNCUT))
        out = [self.whole(t) if u else b"" for t, u in zip(texts, uncut, strict=True)]
        rest = np.flatnonzero(~uncut)
        cut = [texts[i].replace(" ", "\0 ").replace(",\0", "\0,\0").replace(".\0", "\0.\0").replace(".\n", "\0.\0\n\0") for i in rest]
        pieces = pc.split_pattern(pa.array(cut, pa.string()), "\0")
        table = pieces.flatten().dictionary_encode()
        known, piece = self._encoded(table.dictionary.to_numpy(zero_copy_only=False).tolist()), np.asarray(table.indices)
        # The ids of the distinct pieces lie back to back, and those of the texts are picked from them.
        sizes = np.array([len(k) for k in known], np.int64) // self.dtype.itemsize
        starts, n = np.cumsum(sizes) - sizes, sizes[piece]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = np.frombuffer(b"".join(known), self.dtype)[np.repeat(starts[piece] - ends[:-1], n) + np.arange(ends[-1])]
        bounds = ends[np.asarray(pieces.offsets)]
        for i, a, b in zip(rest, bounds[:-1], bounds[1:], strict=True):
            out[i] = ids[a:b].tobytes()
        return out

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [p for p in pieces if p not in self.known]:
            for piece, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self.known[piece] = array("H" if self.dtype.itemsize == 2 else "I", got.ids).tobytes()
        return [self.known[p] for p in pieces]


_encoders: dict[str, TextEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode ``docs`` in ascending key order and return the written segments.

    Each document is followed by ``end_id``.  A null text is an empty one; rows
    without a key come first; repeated rows are written as often as they occur.
    ``tokenizer`` is the path of a byte-level tokenizer file on every executor.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = TextEncoder(tokenizer)
        encoder = _encoders[tokenizer]
        end = np.array([end_id], encoder.dtype).tobytes()
        width, part, number = encoder.dtype.itemsize, TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def segment():
            body = b"".join(ids)
            bounds = EliasFano.of(np.cumsum([len(x) // width for x in ids]))
            row = {"first_key": keys[0], "partition": part, "number": number, "keys": list(keys), "width": width, "ids": body,
                   "n_ids": len(body) // width, "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high,
                   "samples": bounds.samples}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            # Texts are encoded together, about ENCODED_BYTES of them.
            at = np.cumsum([len(t) for t in texts]) // ENCODED_BYTES
            firsts = np.flatnonzero(np.diff(at, prepend=-1)).tolist()
            found = (ids_of for a, b in zip(firsts, [*firsts[1:], len(texts)], strict=False) for ids_of in encoder.encode_all(texts[a:b]))
            for k, ids_of in zip(batch["key"].to_pylist(), found, strict=True):
                keys.append(k)
                ids.append(ids_of + end)
                size += len(ids[-1]) // width
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, size = number + 1, 0
                    keys.clear()
                    ids.clear()
        if keys:
            yield segment()

    schema = pa.schema([("first_key", pa.int64()), ("partition", pa.int32()), ("number", pa.int32()), ("keys", pa.list_(pa.int64())),
                        ("width", pa.int32()), ("ids", pa.binary()), ("n_ids", pa.int64()), ("low_bits", pa.int32()),
                        ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(encode, SEGMENT), "token-files")


def read_token_files(segments: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of the files: key, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is taken
    over the document's ids as little-endian unsigned 32-bit integers.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                ends = EliasFano(len(s["keys"]), s["low_bits"], s["low"], s["high"], s["samples"]).values()
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(s["ids"], f"<u{s['width']}").astype("<u4")
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(s["keys"], pa.int64()), pa.array(starts + s["before"], pa.int64()),
                                                  pa.array(ends - starts, pa.int64()), pa.array(crcs, pa.int64())],
                                                 [key, "start", "n_tokens", "ids_crc32"])

    # One short row per segment of some million ids.
    earlier = Window.partitionBy(F.lit(0)).orderBy(F.col("first_key").asc_nulls_first(), "partition", "number")
    before = stored(segments.select("partition", "number", F.coalesce(F.sum("n_ids").over(
        earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")), "offsets")
    few = before.count() <= BROADCAST_KEYS
    return (segments.drop("first_key").join(F.broadcast(before) if few else before, ["partition", "number"])
            .mapInArrow(rows, f"{key} bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_offsets(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode the corpus to token-id files and read back where each document lies."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), path))

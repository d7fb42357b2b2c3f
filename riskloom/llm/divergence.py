"""How far the sources of a corpus differ in their words, language by language.

Each map task folds its documents into stripes: for every term of a language,
the number of documents that have it and its count in each source.  After so
much text it sends its stripes on and starts anew, so its memory is bounded.
The stripes of a term then meet and are added up, and those of terms that enough
documents have give every source's shares and the divergences between them.

The divergence of two distributions is the sum over terms of
(p - q)^2 / (p + q), in whole numbers, so that it doesn't depend on the order
of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import read_table, stored

#: Documents of a language that must have a term.
LEAST_DOCS = 10
#: Terms listed for each source, those that it favours most.
TOP_TERMS = 10
#: What all shares of a distribution add up to, about.
UNIT = 1_000_000_000
#: Text that a map task folds, in bytes, before it sends its stripes on.
STRIPE_BYTES = 32 << 20
BATCH_ROWS = 10_000
#: Counts, or sums of pairs of sources, that one group compares at most.
GROUP_CELLS = 4_000_000
#: Groups that the terms of a language are dealt to, at least.
LEAST_PARTS = 64

#: Lower-cases A-Z and turns every other ASCII sign that is no letter into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

STRIPE = "lang string, term string, docs bigint, counts map<string,bigint>"


def _as_batch(lang, term, docs, sizes, sources, counts) -> pa.RecordBatch:
    """Stripes from columns; ``sizes`` says how many of the ``sources`` and their ``counts`` belong to each."""
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), term, pa.array(docs, pa.int64()),
                                       pa.MapArray.from_arrays(ends, pa.array(sources, pa.string()), pa.array(counts, pa.int64()))], ["lang", "term", "docs", "counts"])


def fold_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents (lang, source, text), those of ``STRIPE_BYTES`` of text at a time."""
    held, size = [], 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            letters = text.encode("utf-8", "replace").translate(_LETTERS)
            held.append((lang, source, letters))
            size += len(letters)
            if size >= STRIPE_BYTES:
                yield from _stripes(*zip(*held, strict=True))
                held, size = [], 0
    if held:
        yield from _stripes(*zip(*held, strict=True))


def _stripes(langs: tuple[str, ...], sources: tuple[str, ...], letters: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    """Terms are hashed to numbers, and their counts added up as numbers, one for each language, term and source."""
    words = pc.ascii_split_whitespace(pa.array(letters, pa.binary()).cast(pa.string()))
    table = words.flatten().dictionary_encode()
    terms, term = table.dictionary, np.asarray(table.indices, np.int64)
    doc = np.repeat(np.arange(len(letters)), np.diff(words.offsets))
    blank = pc.index(terms, "").as_py()
    term, doc = term[term != blank], doc[term != blank]
    lang, source = pa.array(langs, pa.string()).dictionary_encode(), pa.array(sources, pa.string()).dictionary_encode()
    lang_of, source_of = np.asarray(lang.indices, np.int64), np.asarray(source.indices, np.int64)

    stripe = lang_of[doc] * len(terms) + term
    cells, n = np.unique(stripe * len(source.dictionary) + source_of[doc], return_counts=True)
    stripes, sizes = np.unique(cells // len(source.dictionary), return_counts=True)
    once, _ = np.unique(doc * len(terms) + term, return_counts=True)  # with counts it sorts, which is faster here than hashing
    docs = np.bincount(np.searchsorted(stripes, lang_of[once // len(terms)] * len(terms) + once % len(terms)), minlength=len(stripes))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(0, len(stripes), BATCH_ROWS):
        rows = slice(i, i + BATCH_ROWS)
        of = slice(ends[i], ends[min(i + BATCH_ROWS, len(stripes))])
        yield _as_batch(lang.dictionary.take(pa.array(stripes[rows] // len(terms))), terms.take(pa.array(stripes[rows] % len(terms))), docs[rows],
                        sizes[rows], source.dictionary.take(pa.array(cells[of] % len(source.dictionary))), n[of])


def _merged(rows: pa.Table, starts: np.ndarray, least_docs: int) -> Iterator[pa.RecordBatch]:
    """One stripe for each term whose rows begin at ``starts``, if enough documents have it."""
    docs = np.add.reduceat(np.asarray(rows["docs"]), starts)
    kept = docs >= least_docs
    if not kept.any():
        return
    own = np.repeat(np.cumsum(kept) - 1, np.diff(starts, append=len(rows)))
    wanted = np.repeat(kept, np.diff(starts, append=len(rows)))
    counts = rows["counts"].filter(pa.array(wanted)).combine_chunks()
    ends = np.asarray(counts.offsets)
    sources = counts.keys.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
    names, n = sources.dictionary, np.asarray(counts.items)[ends[0]:ends[-1]]
    cell = np.repeat(own[wanted], np.diff(ends)) * len(names) + np.asarray(sources.indices)
    order = np.argsort(cell, kind="stable")
    cells, first = np.unique(cell[order], return_index=True)
    firsts = pa.array(starts[kept])
    yield _as_batch(rows["lang"].take(firsts).combine_chunks(), rows["term"].take(firsts).combine_chunks(), docs[kept],
                    np.bincount(cells // len(names), minlength=kept.sum()), names.take(pa.array(cells % len(names))), np.add.reduceat(n[order], first))


def _merging(least_docs: int):
    """Adds up the stripes of each term, which follow each other, and keeps the terms of enough documents."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
            new = [pc.not_equal(rows[c][1:], rows[c][:-1]) for c in ("lang", "term")]
            starts = np.concatenate([[0], 1 + np.flatnonzero(pc.or_(*new))])
            # The last term may go on in the next batch.
            if len(starts) > 1:
                yield from _merged(rows.slice(0, starts[-1]), starts[:-1], least_docs)
            rest = rows.slice(starts[-1])
        if rest:
            yield from _merged(rest, np.array([0]), least_docs)

    return merge


def share(n: str, total: str, terms_of_lang: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, a whole number from 1 to about ``UNIT``."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(19,0)) * {UNIT}) div cast({total} + 2 * {terms_of_lang} as decimal(19,0))")


def _shares(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The same for a matrix of counts with a column for each source, by long division in steps that fit 64 bits."""
    whole, rest = np.divmod(counts + 2, weights)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, weights)
        whole = whole * 1000 + digits
    return whole + 1


def _compare(key: tuple[pa.Scalar, ...], stripes: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed divergence over the given terms of each pair of sources whose first is in the group's block."""
    lang, _, block = (k.as_py() for k in key)
    sources = sources.sort_by("source")
    names, blocks = sources["source"].combine_chunks(), sources["blocks"][0].as_py()
    counts = np.zeros((len(stripes), len(names)), np.int64)
    for at, chunk in zip(np.cumsum([0, *(len(c) for c in stripes["counts"].chunks)]), stripes["counts"].chunks, strict=False):
        ends = np.asarray(chunk.offsets)
        rows = np.repeat(np.arange(len(chunk)), np.diff(ends)) + at
        of = slice(ends[0], ends[-1])
        counts[rows, np.asarray(pc.index_in(chunk.keys, names))[of]] = np.asarray(chunk.items)[of]
    p = _shares(counts, np.asarray(sources["total"]) + 2 * np.asarray(sources["terms"])) if len(counts) else counts
    first, second, value = [], [], []
    for i in range(block, len(names), blocks):
        q = p[:, i:i + 1]
        sums = ((p[:, i + 1:] - q) ** 2 // (p[:, i + 1:] + q)).sum(0)
        first.append(np.full(len(sums), i))
        second.append(np.arange(i + 1, len(names)))
        value.append(sums)
    a, b, v = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (first, second, value))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": v})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from its other sources, and by which terms from the language.

    Returns lang, source, part, item, value and rank (from 1, highest value
    first, ties by item).  In part ``pair`` the item is another source and the
    value their divergence; in part ``term`` it is one of the ``top_terms`` terms
    that the source uses more than its language does.

    Nulls in any of the columns count as ''.  A source without terms takes part
    with the shares of a source that has none.  Repeated rows count each time,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    folded = rows.mapInArrow(fold_documents, STRIPE)
    kept = stored(folded.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merging(least_docs), STRIPE), "stripes")
    used = kept.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = stored(rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")), "sources")

    most = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.max("terms").alias("terms")).agg(F.max("n"), F.max("terms")).first()
    n_sources, n_terms = (int(x or 0) for x in most)
    parts, blocks = max(LEAST_PARTS, n_terms * n_sources // GROUP_CELLS), 1 + n_sources ** 2 // GROUP_CELLS
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = kept.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts))).withColumn("block", each_block)
    right = (groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
             .withColumn("block", each_block).withColumn("blocks", F.lit(blocks)))
    keys = ["lang", "part", "block"]
    sums = (left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare, "lang string, a string, b string, value bigint")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = sums.select("lang", "value", both_ways).withColumn("rank", F.row_number().over(ranked))

    of_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    favoured = (kept.select("lang", F.col("term").alias("item"), F.expr("aggregate(map_values(counts), 0L, (a, n) -> a + n)").alias("lang_n"),
                            F.explode("counts").alias("source", "n"))
                .join(groups, ["lang", "source"]).join(of_lang, "lang")
                .select("lang", "source", "item", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")).where("p > q")
                .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
                .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(favoured.withColumn("part", F.lit("term")).drop("p", "q"))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents"))

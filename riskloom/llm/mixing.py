"""Mix sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks.  The mix is a row of slots, one
block each.  A source that is due the share ``w`` of all slots may place its
``k``-th block from slot ``floor(k / w)`` on and has to place it before slot
``ceil((k + 1) / w)``.  Serving the earliest deadline among the released blocks
meets every deadline, so that at any slot each source is less than one block
away from its share.

Shares are whole numbers of slots in a repeating period, so the schedule is
solved once for one period, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import read_table, stored

#: Slots in one period, about; target weights are rounded to one part in this.
PERIOD = 1000
#: Documents in a block.
BLOCK_ROWS = 16
#: Target weight of a source: its number of documents to this power.  Below 1
#: it lifts small sources above their natural share.
TEMPERATURE = 0.8
#: Parts in which the documents of one source are numbered, so that no source
#: has to pass through a single task.
NUMBERING_PARTS = 1024


def period_schedule(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """Slots of one period: (source, share, period, turn, place).

    ``weights`` has one row per source with a positive ``weight``.  ``turn``
    counts the source's blocks in the period from 0; ``place`` is the slot.
    """
    shares = weights.select("source", F.greatest(F.lit(1), F.round(
        F.lit(period) * F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))).cast("int")).alias("share"))
    one = shares.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("s"),
                               F.sum("share").cast("int").alias("period")).where("period > 0")
    order = F.expr("""
        aggregate(sequence(0, period - 1),
          named_struct('done', transform(s, x -> 0), 'picks', cast(array() as array<int>)),
          (state, slot) -> aggregate(
            array(array_min(filter(
              transform(s, (x, i) -> named_struct(
                'deadline', cast(ceil((state.done[i] + 1) * period / x.share) as bigint),
                'source', i,
                'release', cast(floor(state.done[i] * period / x.share) as bigint))),
              c -> c.release <= slot)).source),
            state,
            (old, pick) -> named_struct(
              'done', transform(old.done, (n, i) -> if(i = pick, n + 1, n)),
              'picks', concat(old.picks, array(pick)))),
          state -> state.picks)""")
    slots = one.select("s", "period", F.posexplode(order).alias("place", "pick"))
    turn = F.row_number().over(Window.partitionBy("pick").orderBy("place")) - 1
    return slots.select(F.expr("s[pick].source").alias("source"), F.expr("s[pick].share").alias("share"),
                        "period", turn.alias("turn"), "place")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", weights: DataFrame | None = None,
                period: int = PERIOD, block_rows: int = BLOCK_ROWS, temperature: float = TEMPERATURE) -> DataFrame:
    """Place every document in a mix that follows the target weights.

    Returns one row per placed document: all columns of ``docs`` and ``mix``,
    a struct of ``epoch`` (0 on the first reading), ``block`` (number within
    the source), ``slot`` and ``position`` (the order of the mix).

    No document is left out.  The mix ends once every source has been read
    through; a source that runs dry earlier starts over, so its documents
    appear again with a higher epoch.  ``weights`` (source, weight) gives
    target weights; a source without a positive one, and every source if there
    are no ``weights``, takes its number of documents to the power
    ``temperature``, scaled only by the sum of all weights.  A null source
    counts as the empty one.  Repeated rows are placed one by one.  A column of
    ``docs`` named ``mix`` gives way to the new one.
    """
    docs = docs.drop("mix")
    parted = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(docs[source].cast("string"), F.lit("")).alias("source"),
                         F.pmod(F.xxhash64(docs[key]), F.lit(NUMBERING_PARTS)).alias("part"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parted.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))), "mix-parts")
    sources = parts.groupBy("source").agg(F.sum("n").alias("n"))
    natural = F.pow(F.col("n").cast("double"), F.lit(temperature))
    if weights is None:
        wanted = sources.withColumn("weight", natural)
    else:
        given = weights.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("weight").alias("given"))
        wanted = sources.join(given, "source", "left").withColumn("weight", F.when(F.col("given") > 0, F.col("given")).otherwise(natural))
    slots = stored(period_schedule(wanted, period).join(
        sources.select("source", F.ceil(F.col("n") / block_rows).alias("blocks")), "source"), "mix-slots")
    # The slot of each source's last new block; the mix ends at the latest one.
    last = slots.where(F.expr("turn = (blocks - 1) % share")).select(
        (F.expr("(blocks - 1) div share") * F.col("period") + F.col("place")).alias("slot"))
    end = last.agg(F.max("slot")).first()[0]
    end = -1 if end is None else end
    # One row per source, with as many places in all as the period has slots.
    plan = F.broadcast(slots.groupBy("source", "share", "period", "blocks").agg(
        F.array_sort(F.collect_list(F.struct("turn", "place"))).alias("places")))

    number = F.row_number().over(Window.partitionBy("source", "part").orderBy(F.col(f"row.{key}"))) - 1
    numbered = (parted.withColumn("number", number).join(parts.select("source", "part", "start"), ["source", "part"])
                .withColumn("number", F.col("number") + F.col("start")))
    epochs = F.expr(f"sequence(0L, greatest(0L, ({end} div period + 1) * share - 1 - block) div blocks)")
    slot = F.expr("((block + epoch * blocks) div share) * period + places[cast((block + epoch * blocks) % share as int)].place")
    return (numbered.withColumn("block", F.expr(f"number div {block_rows}"))
            .join(plan, "source").withColumn("epoch", F.explode(epochs)).withColumn("slot", slot)
            .where(F.col("slot") <= end)
            .select("row.*", F.struct("epoch", "block", "slot", (F.col("slot") * block_rows + F.col("number") % block_rows)
                                      .alias("position")).alias("mix")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of the corpus: which document stands where."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.*")

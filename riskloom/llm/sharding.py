"""Reshard a corpus by minimum-cost flow, moving the fewest bytes.

The documents lie in old shards of uneven size and are wanted in ``n`` shards
of equal size.  Old shards are cut into blocks.  A flow from old to new shards
is solved in which a byte that stays where it is costs nothing and a byte that
moves costs one.  The blocks follow the flow, and only the blocks that move are
written anew; all others are read where they lie.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import read_table, stored

#: Blocks in a shard of the wanted size, at least.
BLOCKS_PER_SHARD = 256
#: Largest wanted block.
BLOCK_BYTES = 1 << 30


def text_bytes(text: Column) -> Column:
    """Size of a document: the bytes of its UTF-8 text (null: none) plus one."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def cheapest_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Amounts to send from each supply to each room at the least total cost.

    Successive cheapest augmenting paths.  The rooms must hold all supplies.
    """
    sent: dict[tuple[int, int], int] = defaultdict(int)
    supply, room = list(supply), list(room)
    n, m = len(supply), len(room)
    while any(supply):
        # Cheapest path from any supply left to any room left, by relaxation.
        best = [0 if s else None for s in supply] + [None] * m
        via: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if best[i] is not None and (best[n + j] is None or best[i] + cost[i][j] < best[n + j]):
                        best[n + j], via[n + j], changed = best[i] + cost[i][j], i, True
                    if sent[i, j] and best[n + j] is not None and (best[i] is None or best[n + j] - cost[i][j] < best[i]):
                        best[i], via[i], changed = best[n + j] - cost[i][j], n + j, True
        at = min((j for j in range(m) if room[j]), key=lambda j: best[n + j])
        path, node = [], n + at
        while via[node] is not None:
            path.append((via[node], node))
            node = via[node]
        amount = min([supply[node], room[at], *(sent[b, a - n] for a, b in path if a >= n)])
        for a, b in path:
            if a < n:
                sent[a, b - n] += amount
            else:
                sent[b, a - n] -= amount
        supply[node] -= amount
        room[at] -= amount
    return {k: v for k, v in sent.items() if v}


def place_blocks(blocks: list[tuple[str, int, int]], n_shards: int) -> dict[tuple[str, int], tuple[int, bool]]:
    """New shard of each block (old shard, number, bytes), and whether it moves.

    The largest old shards keep their place as the new shards 0, 1, ...; the
    new shards get equal room.
    """
    sizes: dict[str, int] = defaultdict(int)
    for old, _, size in blocks:
        sizes[old] += size
    olds = sorted(sizes, key=lambda old: (-sizes[old], old))
    total = sum(sizes.values())
    room = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    flow = cheapest_flow([sizes[old] for old in olds], room, [[int(i != j) for j in range(n_shards)] for i in range(len(olds))])
    where, rest = {}, []
    for old, number, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        i = olds.index(old)
        j = max(range(n_shards), key=lambda j: (flow.get((i, j), 0) >= size, i == j, flow.get((i, j), 0)))
        if flow.get((i, j), 0) >= size:
            flow[i, j] -= size
            room[j] -= size
            where[old, number] = (j, i != j)
        else:
            rest.append((old, number, size, i))
    # What no single flow could take whole: the largest first, into the most room.
    for old, number, size, i in rest:
        j = max(range(n_shards), key=lambda j: (room[j], i == j))
        room[j] -= size
        where[old, number] = (j, i != j)
    return where


def reshard(docs: DataFrame, n_shards: int, old: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into one of ``n_shards`` shards of near equal bytes.

    Returns the columns of ``docs`` and ``placed``, a struct of ``shard``,
    ``slot`` (gapless from 0 in each shard) and ``moved``.  Documents that move
    come from newly written files, the others from where they lie.  A null old
    shard is an old shard of its own.  Repeated rows are placed one by one and
    an empty table gives no rows.  Sizes differ by about one block; a document
    larger than that is a block of its own if the shard is small.  A column of
    ``docs`` named ``placed`` gives way to the new one.
    """
    spark, docs = docs.sparkSession, docs.drop("placed")
    home = F.coalesce(F.concat(F.lit("="), docs[old].cast("string")), F.lit(""))
    sized = docs.select(F.struct(*docs.columns).alias("row"), home.alias("old"), text_bytes(docs[text]).alias("size"))
    totals = {r["old"]: r["size"] for r in sized.groupBy("old").agg(F.sum("size").alias("size")).collect()}
    wanted = max(1, min(BLOCK_BYTES, sum(totals.values()) // (n_shards * BLOCKS_PER_SHARD)))
    cuts = spark.createDataFrame([(o, s // wanted + 1) for o, s in totals.items()], "old string, cuts long")
    # One row per old shard; at most n_shards * BLOCKS_PER_SHARD blocks more than old shards, or one per BLOCK_BYTES.
    blocked = sized.join(F.broadcast(cuts), "old").withColumn("block", F.pmod(F.xxhash64(F.col(f"row.{key}")), "cuts"))
    counts = blocked.groupBy("old", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    where = place_blocks([(r["old"], r["block"], r["size"]) for r in counts], n_shards)
    used: dict[int, int] = defaultdict(int)
    plan = []
    for r in sorted(counts, key=lambda r: (r["old"], r["block"])):
        shard, moved = where[r["old"], r["block"]]
        plan.append((r["old"], r["block"], shard, used[shard], moved))
        used[shard] += r["n"]
    places = F.broadcast(spark.createDataFrame(plan, "old string, block long, shard int, start long, moved boolean"))
    placed = blocked.select("row", "old", "block").join(places, ["old", "block"])
    moved = stored(placed.where("moved").repartition("shard", "block"), "moved-blocks")
    slot = F.col("start") + F.row_number().over(Window.partitionBy("old", "block").orderBy(f"row.{key}")) - 1
    return placed.where("not moved").unionByName(moved).select(
        "row", F.struct("shard", slot.alias("slot"), "moved").alias("placed")).select("row.*", "placed")


def resharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """The corpus, delivered by source, in 16 shards of equal size."""
    docs = reshard(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"), n_shards)
    return docs.select("doc_id", text_bytes(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                       "placed.shard", "placed.slot", F.lit(None).cast("int").alias("grown_shard"), "placed.moved")

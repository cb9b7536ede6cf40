"""Balanced shards that keep linked documents together.

Documents start in shards dealt by hash.  In each round of label propagation, every linked document
looks at the shards of the documents it follows and asks to move to the one that holds most of them;
each shard admits as many bytes as its capacity leaves room for, members of small groups first, so a
group too large for any shard does not keep the others apart.  Links lead from a document to an earlier
one, so two linked documents never swap places.  At the end shards above the mean hand over
what they hold too much, unlinked documents first, to those below it: sizes differ by about one document.

Only one number per shard ever reaches the driver.  Running totals are taken in two levels, within
bounded buckets and over the buckets, so no task holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize

BUCKET_ROWS = 20_000
SLACK = 0.2  # room above the mean size while documents move; the end evens it out
CROWDS = 48  # powers of two of a group's size


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard (from 0), slot (gapless from 0 within the shard).

    Documents of equal text are linked to the first of them.  size is the text's bytes plus one; null
    texts count as empty.  Repeated rows and null ids are dealt like any others.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    nodes = materialize(docs.select(
        F.monotonically_increasing_id().alias("node"), F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("mark")), "documents")
    same = ["mark", "text_crc32", "size"]
    leaders = materialize(nodes.groupBy(*same).agg(F.min("node").alias("leader"), F.count("*").alias("copies")).where("copies > 1"), "leaders")
    links = materialize(nodes.join(leaders, same).where("node != leader")
                        .select("node", "leader", F.floor(F.log2("copies")).cast("int").alias("crowd")), "links")
    placed = propagate(nodes.select("node", "size"), links, shards, rounds)
    numbered = running_total(placed, "shard", F.lit(0), F.lit(1)).select("node", "shard", F.col("before").alias("slot"))
    return nodes.join(numbered, "node").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def propagate(nodes: DataFrame, links: DataFrame, shards: int, rounds: int) -> DataFrame:
    """(node, size, linked, shard) for nodes (node, size) and links (node, leader, crowd).

    A link leads from a node to an earlier one; crowd is the power of two of their group's size.
    """
    linked = links.select("node").union(links.select("leader")).distinct().withColumn("linked", F.lit(True))
    state = materialize(nodes.join(linked, "node", "left").select(
        "node", "size", F.coalesce("linked", F.lit(False)).alias("linked"), F.expr(f"cast(pmod(xxhash64(node), {shards}) as int)").alias("shard")), "shards")
    for turn in range(rounds):
        leaders = state.select(F.col("node").alias("leader"), F.col("shard").alias("wanted"))
        votes = links.join(leaders, "leader").groupBy("node", "wanted").agg(F.count("*").alias("votes"), F.min("crowd").alias("crowd"))
        choice = votes.groupBy("node").agg(F.max(F.struct("votes", -F.col("crowd"), "wanted", "crowd")).alias("best")).select("node", "best.wanted", "best.crowd")
        moves = materialize(state.join(choice, "node").where("wanted != shard")
                            .select("node", "size", "wanted", (F.col("wanted") * CROWDS + F.col("crowd")).alias("queue")), "moves")
        asked = _sizes(moves, "queue", shards * CROWDS)
        if not any(asked):
            break
        sizes = _sizes(state, "shard", shards)
        admitted = []
        for shard, size in enumerate(sizes):
            room = max(0.0, sum(sizes) / shards * (1 + SLACK) - size)
            for want in asked[shard * CROWDS:(shard + 1) * CROWDS]:
                admitted.append(min(1.0, room / want) if want else 0.0)
                room = max(0.0, room - want)
        chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        moves = moves.where(chance < F.array(*map(F.lit, admitted))[F.col("queue")]).select("node", "wanted")
        state = materialize(state.join(moves, "node", "left").select("node", "size", "linked", F.coalesce("wanted", "shard").alias("shard")), "shards")
    return _level(state, shards)


def _sizes(df: DataFrame, column: str, values: int) -> list[int]:
    """The total size for each value from 0 of a column."""
    sizes = {r[0]: r[1] for r in df.groupBy(column).agg(F.sum("size")).collect()}
    return [sizes.get(v, 0) for v in range(values)]


def _level(state: DataFrame, shards: int) -> DataFrame:
    """Move the surplus of shards above the mean size into the gaps of those below it."""
    sizes = _sizes(state, "shard", shards)
    over = [s - sum(sizes) / shards for s in sizes]
    surplus = F.array(*[F.lit(max(x, 0.0)) for x in over])
    first = F.array(*[F.lit(sum(max(x, 0.0) for x in over[:i])) for i in range(shards)])
    totals = running_total(state, "shard", F.col("linked").cast("int"), F.col("size"))
    middle = F.col("before") + F.col("size") / 2
    gap_ends = [(i, sum(max(-x, 0.0) for x in over[:i + 1])) for i in range(shards) if over[i] < 0]
    target = F.col("shard")
    for i, end in reversed(gap_ends):
        target = F.when(first[F.col("shard")] + middle < end, i).otherwise(target)
    return materialize(totals.select("node", "size", "linked", F.when(middle < surplus[F.col("shard")], target).otherwise(F.col("shard")).alias("shard")), "shards")


def running_total(df: DataFrame, group: str, rank: Column, value: Column) -> DataFrame:
    """df with `before`: the total value of the rows before each one in its group, by rank, then by a hash of node."""
    buckets = max(1, df.count() // BUCKET_ROWS)
    keyed = df.withColumn("rank", rank).withColumn("bucket", F.pmod(F.xxhash64("node", F.lit("bucket")), F.lit(buckets))).withColumn("value", value.cast("long"))
    bucket = [group, "rank", "bucket"]
    sums = keyed.groupBy(*bucket).agg(F.sum("value").alias("value"))
    earlier = Window.partitionBy(group).orderBy("rank", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(*bucket, F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(*bucket).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    inner = keyed.withColumn("inner", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return inner.join(bases, bucket).withColumn("before", F.col("base") + F.col("inner")).drop("rank", "bucket", "value", "inner", "base")

"""Mixtures of sources by target weights, shard by shard.

Every source's documents are laid end to end in a seeded order and repeat without end; a block is
the next BLOCK words.  The mixture's blocks are seats, given to the sources by the highest quotients
target / (2 k + 1) (Sainte-Lague's method).  That method is house-monotone: a longer mixture only
adds seats.  So the seats of the first j shards are apportioned for each j, and a shard takes what
its source gained: each shard holds a whole number of blocks of every source, and the mixture is on
target after each shard.

Sources take the blocks of their seeded order in turn.  A document's share of a shard then follows
from running word counts alone, and nearly all documents stay whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize

BLOCK = 64
BUCKET_ROWS = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1,), total_share: float = 1.5, most_repeats: int = 2, shards: int = 16,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: its id, source, size, source_size, target, taken and parts.

    Sizes count words.  The mixture has total_share times the words of all documents.  weights go to
    the sources in the order of their names, null last, from the start again where they run out.  No
    source takes more than most_repeats times its words; the others share what it leaves by weight.

    parts lists the places of the document in the mixture: shard (from 0), start (the document's words
    before it) and words; taken is their sum.  Null and empty texts, and texts of white space, have no
    words and no parts.  Rows equal in id, source and text stand next to each other in the seeded order.
    The result depends on the rows and the seed, not on how the rows are stored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    mark = F.xxhash64(F.lit(seed), F.col(id_col), text)
    copies = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), mark.alias("mark"))
            .groupBy("source", "mark", "id", "size").agg(F.count("*").alias("copies")), "sized-documents")
    sizes = copies.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    sources = materialize(shard_ends(source_targets(sizes, weights, total_share, most_repeats), shards, most_repeats), "sources")
    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    placed = _positions(copies).alias("d").join(sources.alias("s"), same_source).select(
        "d.*", "source_size", "target", "ends", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    begin = F.col("before") + F.col("copy") * F.col("size")
    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda turn: _parts(begin + turn * F.col("source_size"))))
    found = placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", parts.alias("parts"))
    return found.withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources reach their limit in the order of limit / weight.  The first one that stays below it, given
    what those before leave, fixes the words for each unit of weight of all the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limits = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]) \
        .withColumn("limit", F.col("source_size") * float(most_repeats))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    unit = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    ranked = limits.withColumn("unit", unit).withColumn("rank", F.row_number().over(by_ratio))
    stays_below = F.when(F.col("unit") * F.col("weight") <= F.col("limit"), F.struct("rank", "unit"))
    return ranked.withColumn("unit", F.min(stays_below).over(everywhere)["unit"]).select("source", "source_size", F.least("limit", F.coalesce(F.col("unit") * F.col("weight"), "limit")).alias("target"))


def shard_ends(targets: DataFrame, shards: int, most_repeats: int) -> DataFrame:
    """targets with `ends`: for each shard, the words that the source has given when it is full."""
    whole = targets.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK).cast("long"))
    houses = whole.select("source", F.col("target").alias("weight"), F.posexplode(
        F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda j: F.expr("blocks") * j / shards)).alias("shard", "seats"))
    seats = apportion(houses.withColumn("seats", F.floor("seats")), "shard", "source")
    given = F.least(F.col("quota") * BLOCK, F.col("source_size") * most_repeats)
    ends = seats.join(targets.select(F.col("source").alias("name"), "source_size"), F.col("source").eqNullSafe(F.col("name"))) \
        .groupBy("source").agg(F.array_sort(F.collect_list(F.struct("shard", given.alias("end")))).alias("ends"))
    return targets.alias("t").join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source"))).select(
        "t.*", F.transform("ends", lambda e: e["end"]).alias("ends"))


def apportion(claims: DataFrame, house: str, party: str) -> DataFrame:
    """claims (house, party, weight, seats) with `quota`: the party's seats in a house of that many, by the highest quotients.

    Rounding weight times a factor gives at most half a seat too many or too few for each party.  With
    parties / 2 + 1 seats more or less in the factor, it gives a quota's upper and lower bound.  Only the
    seats between them, about two for each party, are ranked.  Ties go to the first party, null last.
    """
    everyone = Window.partitionBy(house)
    total, slack = F.sum("weight").over(everyone), F.count("*").over(everyone) / 2 + 1

    def bound(seats: Column) -> Column:
        return F.when(F.col("total") > 0, F.greatest(F.floor(F.col("weight") * seats / F.col("total") + 0.5), F.lit(0))).otherwise(0).cast("long")

    bounds = claims.withColumn("total", total).withColumn("slack", slack) \
        .withColumn("least", bound(F.col("seats") - F.col("slack"))).withColumn("most", bound(F.col("seats") + F.col("slack")))
    sure = bounds.withColumn("open", F.col("seats") - F.sum("least").over(everyone))
    seats = sure.where("most > least").select("*", F.explode(F.sequence(F.col("least"), F.col("most") - 1)).alias("seat"))
    by_quotient = Window.partitionBy(house).orderBy((F.col("weight") / (2 * F.col("seat") + 1)).desc(), F.col(party).asc_nulls_last())
    won = seats.withColumn("rank", F.row_number().over(by_quotient)).where("rank <= open").groupBy(house, party).agg(F.count("*").alias("won"))
    return sure.alias("a").join(won.alias("w"), (F.col(f"a.{house}") == F.col(f"w.{house}")) & F.col(f"a.{party}").eqNullSafe(F.col(f"w.{party}")), "left") \
        .select(*[F.col(f"a.{c}") for c in claims.columns], (F.col("least") + F.coalesce("won", F.lit(0))).alias("quota"))


def _positions(copies: DataFrame) -> DataFrame:
    """copies with `before`: the words before them in their source's seeded order, in buckets of bounded size."""
    buckets = max(1, copies.count() // BUCKET_ROWS)
    keyed = copies.withColumn("bucket", F.pmod(F.xxhash64("mark"), F.lit(buckets))).withColumn("words", F.col("size") * F.col("copies"))
    bases = keyed.groupBy("source", "bucket").agg(F.sum("words").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = bases.select(F.col("source").alias("of"), F.col("bucket").alias("in"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "bucket").orderBy("mark", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inner = keyed.withColumn("inner", F.coalesce(F.sum("words").over(within), F.lit(0)))
    return inner.join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))) \
        .select(*copies.columns, (F.col("base") + F.col("inner")).alias("before"))


def _parts(begin: Column) -> Column:
    """What each shard takes of the words from begin on, where the source's shards end at `ends`."""
    pieces = F.transform("ends", lambda end, j: F.struct(
        j.alias("shard"), F.greatest(F.coalesce(F.get("ends", j - 1), F.lit(0)) - begin, F.lit(0)).cast("long").alias("start"),
        F.least(end - begin, F.col("size")).cast("long").alias("stop")))
    return F.transform(F.filter(pieces, lambda p: p["stop"] > p["start"]),
                       lambda p: F.struct(p["shard"], p["start"], (p["stop"] - p["start"]).alias("words")))

"""How far the sources of a language differ in their words, and by which words.

Every source gives each of its language's terms a smoothed probability, in billionths.  Two sources
differ by the sum, over all terms, of a price that depends on the two probabilities alone.  So it is
enough to know how many terms stand at each pair of levels.  Terms are dealt into blocks, and in a
block every source has an indicator column for each level that occurs there; the columns of one source
multiplied by those of the others give all joint tables, which are exact counts.  Each occupied cell
is then priced once.

Terms of like frequency share a block, so most blocks have few levels.  Sources are dealt into panels,
and blocks are multiplied for each pair of panels: a task holds BLOCK terms and two panels at most.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize
from herdsight.llm.words import LETTERS, words

BLOCK = 256  # terms
TERMS_HELD = 1_000_000
SCALE = 1_000_000_000
LEVEL_BITS = 31


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10, panel_sources: int = 32,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """lang, source, part, item, value, rank: how far a source is from each other one, and its most telling terms.

    Terms are runs of ASCII letters, A to Z lower-cased, and of all characters beyond ASCII.  Those in at
    least least_documents documents of their language count.  Part `pair` ranks the language's other
    sources by their distance, part `term` the top_terms terms that are more frequent in the source than
    in its language.  Equal values go by item.  Null texts, languages and sources count as empty; a source
    without terms is compared like any other, and in a language without terms all distances are zero.
    A panel has panel_sources sources; the result does not depend on it.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    counts = materialize(
        plain.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
             .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = materialize(
        counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"))
              .where(F.col("documents") >= least_documents).select("lang", "term", "in_lang", F.floor(F.log2("in_lang")).cast("int").alias("magnitude")), "kept-terms")
    held = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "in_lang", "magnitude")
    sources = materialize(_sources(counts, held, kept), "sources").withColumn("panel", F.floor(F.col("number") / panel_sources).cast("int"))
    p, q = _probability(F.col("n"), F.col("words")), _probability(F.col("in_lang"), F.col("lang_words"))
    levels = materialize(held.join(sources, ["lang", "source"]).select("lang", "source", "panel", "term", "magnitude", p.alias("p"), q.alias("q")), "levels")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = levels.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    pairs = _distances(levels, sources, kept).select("lang", F.explode(F.array(
        F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("pair"), "value")
    pairs = pairs.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    ranked = [part.withColumn("rank", F.row_number().over(by_value)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a row without a term stands for each of these.

    Counts are handed on whenever TERMS_HELD of them have gathered.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            occurrences, documents = held[lang, source]
            found = words(text, LETTERS)
            occurrences.update(found)
            documents.update(set(found))
        if sum(len(documents) for _, documents in held.values()) > TERMS_HELD:
            yield from _term_rows(held)
            held.clear()
    yield from _term_rows(held)


def _term_rows(held: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (occurrences, documents) in held.items():
        n = len(documents) + 1
        terms = pa.array([None, *documents], pa.binary()).cast(pa.string())
        counts = [pa.array([0, *(counter[t] for t in documents)], pa.int64()) for counter in (occurrences, documents)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array([source] * n), terms, *counts], ["lang", "source", "term", "n", "documents"])


def _sources(counts: DataFrame, held: DataFrame, kept: DataFrame) -> DataFrame:
    """Every source of every language: its number there, its words, those of the language, and the number of terms."""
    words_of = held.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_words"))
    every = counts.where("term is null").select("lang", "source").join(words_of, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    by_name = Window.partitionBy("lang").orderBy("source")
    return every.withColumn("number", F.row_number().over(by_name) - 1)


def _probability(count: Column, total: Column) -> Column:
    """The smoothed share of total, in billionths and at least one; exact for any count."""
    parts = F.lit(SCALE).cast("decimal(10,0)") * (count + 2)
    return 1 + F.coalesce(F.call_function("div", parts, F.nullif(total + 2 * F.col("terms"), F.lit(0)).cast("decimal(20,0)")), F.lit(0))


def _distances(levels: DataFrame, sources: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, other, value) for each two sources of a language."""
    shelves = materialize(  # as a table Spark sees how small it is, and leaves the levels where they are
        kept.groupBy("lang", "magnitude").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "shelves")
    block = F.expr("cast(pmod(xxhash64(term), blocks) as int)").alias("block")
    present = levels.join(shelves, ["lang", "magnitude"]).select("lang", "magnitude", block, F.lit(0).alias("in_block"), "source", "panel", "term", "p")
    dealt = kept.join(shelves, ["lang", "magnitude"]).groupBy("lang", "magnitude", block).agg(F.count("*").cast("int").alias("in_block"))
    absent = sources.join(dealt, "lang", "left").select(  # the level of terms that a source lacks, for every block
        "lang", "magnitude", "block", F.coalesce("in_block", F.lit(0)).alias("in_block"), "source", "panel",
        F.lit(None).cast("string").alias("term"), _probability(F.lit(0), F.col("words")).alias("p"))
    panels = sources.groupBy("lang").agg(F.max("panel").alias("last"))
    met = present.unionByName(absent).join(panels, "lang").withColumn("met", F.explode(F.sequence(F.lit(0), "last")))
    values = met.withColumn("first", F.least("panel", "met")).withColumn("second", F.greatest("panel", "met")) \
        .select("lang", "magnitude", "block", "in_block", "first", "second", "source", "panel", "term", "p") \
        .groupBy("lang", "magnitude", "block", "first", "second").applyInArrow(_price_block, "lang string, source string, other string, value long")
    return values.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def _price_block(rows: pa.Table) -> pa.Table:
    """What one block of terms adds to the distance of each two sources of the two panels.

    Terms of the block that none of these sources holds count too: the sources lack them at different levels.
    """
    p, term, source = rows["p"].to_numpy(), rows["term"].combine_chunks(), rows["source"].combine_chunks()
    absent = np.asarray(term.is_null())
    names = source.filter(pa.array(absent))
    panel = rows["panel"].to_numpy()[absent]
    found = term.drop_null().dictionary_encode()
    level = np.tile(p[absent], (rows["in_block"].to_numpy().max(), 1))
    level[found.indices.to_numpy(), pc.index_in(source.filter(pa.array(~absent)), names).to_numpy()] = p[~absent]

    first, second = (np.flatnonzero(panel == rows[c][0].as_py()) for c in ("first", "second"))
    hot, prices, owner = _indicators(level[:, second])
    pairs, values = [], []
    for x in first:
        own_hot, own_prices, _ = _indicators(level[:, [x]])
        joint = own_hot.T @ hot
        i, j = joint.nonzero()
        gap, total = own_prices[i] - prices[j], own_prices[i] + prices[j]
        parts = joint[i, j] * (gap * gap // total).astype(np.float64)  # whole numbers below 2 ** 53
        sums = np.bincount(owner[j], weights=parts, minlength=len(second)).astype(np.int64)
        new = (second > x) | (panel[second] != panel[x])
        pairs += [(x, y) for y in second[new]]
        values.append(sums[new])
    x, y = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(x), pa.string()), "source": names.take(pa.array(x)), "other": names.take(pa.array(y)),
                     "value": pa.array(np.concatenate(values) if values else x)})


def _indicators(level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One column for each source and level that occurs, with the column's level and source."""
    coded = (np.arange(level.shape[1]) << LEVEL_BITS) + level
    columns, at = np.unique(coded, return_inverse=True)
    hot = np.zeros((len(level), len(columns)), np.float32)
    hot[np.arange(len(level))[:, None], at.reshape(level.shape)] = 1
    return hot, columns & ((1 << LEVEL_BITS) - 1), columns >> LEVEL_BITS

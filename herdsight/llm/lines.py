"""Line deduplication: repeated and nearly repeated lines stay where they first occur.

Lines are compared by their words, which lie between spaces.  Equal lines are duplicates; so are long
lines that one edit (a word inserted, removed or replaced) turns into each other.  They are found by
their neighbourhoods: every line emits a hashed key for each way to leave one word out or to make
room for one, equal keys are joined, and the edit distance of what meets is verified.

One edit leaves the first or the last half of a line as it was.  So only lines that share a half with
another line emit their neighbourhood, and the text of all others is not looked at again.  Each
key keeps only its earliest line, so a thousand variants of a line are a thousand links, not a million.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize

LINE = ["a", "b"]  # two hashes of a line's text
PLACE = ["id", "mark", "no"]  # document, hash of its text, position


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1, near_words: int = 5) -> DataFrame:
    """One row per document: row (all its columns as a struct), text without repeated lines, n_lines, n_removed.

    The earliest line is that of the smallest id (null first), then the smallest text hash, then
    position.  A line goes if it equals an earlier one or is one edit away from it, even if that one
    went itself.  Blank lines always stay.  Null texts stay null, with no lines.
    Rows equal in id and text are one document read twice, and are treated alike.

    With edits = 0 only equal lines count as repeats.  With edits = 1, so do lines that differ in one
    word, if both have near_words words or more; in shorter lines one word is most of what they say
    ('Chapter 1', 'Chapter 2').
    """
    if edits not in (0, 1):
        raise ValueError(f"edits must be 0 or 1, not {edits}")
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                        F.posexplode(F.split(text_col, "\n", -1)).alias("no", "line")).select("id", "mark", "no", F.trim("line").alias("text"))
    size = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    keyed = lines.withColumn("size", size).where(F.col("text").rlike(r"(?U)\S")).select("*", F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    is_long = (F.col("size") >= near_words) & F.lit(edits > 0)
    places = materialize(keyed.select(*LINE, *PLACE, F.when(is_long, _ends(F.col("text"), F.col("size"))).alias("ends")), "lines")

    ends = places.select(*LINE, F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least != most").hint("shuffle_hash")
    suspects = ends.join(shared, "end", "left_semi").select(*LINE, F.lit(True).alias("suspect")).distinct()
    lines_seen = places.groupBy(*LINE).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies"))  # one row per line, however often it occurs
    firsts = materialize(lines_seen.join(suspects.hint("shuffle_hash"), LINE, "left").where("copies > 1 or suspect"), "first-lines")
    wanted = firsts.where("suspect").select(*LINE, "first.*")
    texts = materialize(keyed.where(is_long).join(wanted.hint("shuffle_hash"), _same(keyed, wanted), "left_semi").dropDuplicates(LINE).select(
        F.struct(*LINE).alias("line"), F.struct(*PLACE).alias("place"), F.split("text", " ", -1).alias("words")), "suspect-lines")
    near = _near_earlier(texts).select("line.*", F.lit(True).alias("near"))

    found = firsts.join(near, LINE, "left").where("copies > 1 or near").select(*LINE, "first", F.coalesce("near", F.lit(False)).alias("near"))
    found = materialize(found, "repeated-lines")  # as a table it lets Spark split the places of a very common line
    gone = places.drop("ends").join(found.hint("shuffle_hash"), LINE).where(F.col("near") | (F.struct(*PLACE) != F.col("first"))).groupBy("id", "mark").agg(F.collect_set("no").alias("gone"))
    gone = materialize(gone, "places-of-repeats")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_mark"), F.col(text_col).alias("own_text"))
    out = rows.join(gone.hint("shuffle_hash"), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_mark") == F.col("mark")), "left")

    def rest(parts: Column) -> Column:
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone")), lambda i: parts[i]), "\n")

    kept = F.when(F.col("gone").isNull(), F.col("own_text")).otherwise(F.transform(F.array(F.split("own_text", "\n", -1)), rest)[0])
    ends_of_lines = F.octet_length("own_text") - F.octet_length(F.replace("own_text", F.lit("\n"), F.lit("")))
    count = F.coalesce(ends_of_lines + 1, F.lit(0))
    return out.select("row", kept.alias("text"), count.alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def _same(a: DataFrame, b: DataFrame) -> Column:
    """Whether both rows are the same line at the same place."""
    return reduce(and_, [a[c].eqNullSafe(b[c]) if c == "id" else a[c] == b[c] for c in (*LINE, *PLACE)])


def _ends(text: Column, size: Column) -> Column:
    """Hashes of the first and of the last half; of two lines one word apart, the shorter sets the length."""
    return F.array_distinct(F.array(*[F.xxhash64(F.lit(side), F.call_function("substring_index", text, F.lit(" "), F.floor(whole / 2).cast("int") * side))
                                      for whole in (size, size - 1) for side in (1, -1)]))


def _near_earlier(texts: DataFrame) -> DataFrame:
    """The lines that are one edit away from an earlier one."""
    keys = materialize(_neighbourhoods(texts), "neighbourhoods")
    met = keys.groupBy("hash").agg(F.min("line.a").alias("least"), F.max("line.a").alias("most")).where("least != most")
    keys = materialize(keys.join(met.hint("shuffle_hash"), "hash", "left_semi").join(texts.select("line", "place"), "line"), "shared-neighbourhoods")
    earliest = keys.groupBy("hash").agg(F.min(F.struct("place", "line")).alias("other"))
    pairs = keys.join(earliest, "hash").where("other.place < place").select("line", F.col("other.line").alias("earlier")).distinct()
    words = texts.select("line", "words")
    both = pairs.join(words, "line").join(words.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    return both.where(_one_edit(F.col("words"), F.col("earlier_words"))).select("line").distinct()


def _neighbourhoods(texts: DataFrame) -> DataFrame:
    """(line, hash): each line with each word's place left open, and with a place opened before, between and after its words.

    A key stands for the words before the open place and those after it, in their order, so any two
    lines under one key are one edit apart.  Words are hashed with their distance from the line's
    start (ahead) or end (behind) and joined by exclusive or; running values give all keys of a line.
    """
    marks = F.transform("words", lambda w, i: F.struct(F.xxhash64(i, w).alias("ahead"), F.xxhash64(i - F.size("words"), w).alias("behind")))
    hashed = texts.select("line", F.transform(F.array(marks), lambda m: F.struct(
        m["behind"].alias("behind"), _running_xor(F.concat(
            F.array(F.aggregate(m["behind"], F.lit(0).cast("long"), lambda s, x: s.bitwiseXOR(x))),
            F.transform(m, lambda x: x["ahead"].bitwiseXOR(x["behind"])))).alias("opened")))[0].alias("of"))
    places = hashed.select("line", (F.size("of.opened") - 1).alias("size"), F.posexplode(F.arrays_zip("of.opened", "of.behind")).alias("at", "key"))
    opened = F.xxhash64("at", "size", "key.opened")
    left_open = F.when(F.col("key.behind").isNotNull(), F.xxhash64("at", F.col("size") - 1, F.col("key.opened").bitwiseXOR(F.col("key.behind"))))
    return places.select("line", F.explode(F.array(opened, left_open)).alias("hash")).where("hash is not null")


def _running_xor(values: Column) -> Column:
    """Each value joined with all before it, over steps that double, so that long lines take little longer a word."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, values, lambda s, step: F.transform(s, lambda x, i: F.when(i >= step, x.bitwiseXOR(s[i - step])).otherwise(x)))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether common start and end leave at most one word of the longer text."""
    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1

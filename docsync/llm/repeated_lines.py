"""Runs of lines that a corpus repeats, found by the names of short runs.

Each line is named by a hash, and the name of a longer run is made of those of the two runs
that overlap in it.  Both lie in the same document, so this needs no shuffle.  A run counts if
it has enough lines or enough words, or is a whole text, so that long paragraphs and copies go
and short common lines stay.
Only the shortest runs that count are compared: the first one with a name stays, the others
are deleted, and neighbouring ones make up the maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.storage import stored

#: Lines that must repeat together, or words in fewer lines.
MIN_LINES, MIN_WORDS = 3, 50


def shortest_runs(texts: DataFrame, key: list[str], min_lines: int, min_words: int) -> DataFrame:
    """``(*key, line, length, name)`` of the runs that count, but not without their first or last line."""
    names = texts.select(*key, F.split("text", "\n", -1).alias("lines")).select(
        *key, F.transform("lines", lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("words"), F.transform("lines", lambda x: F.xxhash64(x)).alias("names1")
    )
    for n in range(1, min_lines):
        less = F.greatest(F.size(f"names{n}") - 1, F.lit(0))
        pairs = F.arrays_zip(F.slice(f"names{n}", 1, less).alias("a"), F.slice(f"names{n}", 2, less).alias("b"))
        names = names.withColumn(f"names{n + 1}", F.transform(pairs, lambda p: F.xxhash64(p["a"], p["b"])))

    def counts(line: Column, length: int) -> Column:
        return F.lit(length >= min_lines) | (sum((F.get("words", line + i) for i in range(length)), F.lit(0)) >= min_words)

    def runs(length: int) -> Column:
        every = F.transform(f"names{length}", lambda name, i: F.struct(i.alias("line"), F.lit(length).alias("length"), name.alias("name")))
        shortest = lambda i: F.lit(True) if length == 1 else ~(counts(i, length - 1) & counts(i + 1, length - 1))
        whole = (F.size("words") == length) & F.exists("words", lambda n: n > 0)  # a short text is held against other whole texts
        return F.filter(every, lambda x: whole | (counts(x["line"], length) & shortest(x["line"])))

    return names.select(*key, F.inline(F.concat(*(runs(n + 1) for n in range(min_lines)))))


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs (doc_id, text)`` without later copies of runs of ``min_lines`` lines or ``min_words`` words.

    Copies of whole texts go too, however short.

    Returns ``doc_id, text, n_lines, removed``, the deleted runs as numbers of their first and
    last lines, from 0.
    First means the smallest id, then a hash of the text, then the line; null ids come first.
    A line that is part of a first copy stays, so each repeated run is left whole once, even
    if copies overlap.  Null and empty texts are returned as they are.  Repeated rows are one
    text and are treated alike; other columns are ignored.
    """
    key = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs = stored(shortest_runs(texts.where(F.col("text").isNotNull()), key, min_lines, min_words), "runs")
    place = F.struct(*key, "line")
    repeated = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last")
    copies = runs.join(stored(repeated, "repeated"), "name").select(*key, F.struct("line", "length").alias("run"), (F.col("first") == place).alias("is_first"))
    covered = (
        copies.distinct()
        .groupBy(*key)
        .agg(F.collect_list(F.when(~F.col("is_first"), F.col("run"))).alias("later"), F.collect_list(F.when(F.col("is_first"), F.col("run"))).alias("first"))
    )
    spread = lambda found: F.array_distinct(F.flatten(F.transform(found, lambda x: F.sequence(x["line"], x["line"] + x["length"] - 1))))
    gone = covered.select(*key, F.array_sort(F.array_except(spread("later"), spread("first"))).alias("gone")).where(F.size("gone") > 0)
    beside = lambda by: F.array_except("gone", F.transform("gone", lambda i: i + by))  # lines without such a neighbour
    removed = stored(gone.select(*key, F.arrays_zip(beside(1).alias("first"), beside(-1).alias("last")).alias("removed")), "removed")

    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_hash") == F.col("r.text_hash"))
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.exists("removed", lambda run: i.between(run["first"], run["last"]))), "\n")
    # One plan at all sizes: a shuffle, also where the list would be small enough to broadcast.
    return texts.alias("d").join(removed.alias("r").hint("merge"), same, "left").select(
        "d.doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<struct<first:int,last:int>>")).alias("removed"),
    )


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """What is left of each document once repeated runs of lines are gone?"""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))

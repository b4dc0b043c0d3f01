"""Benchmark passages in a corpus, found through a distributed positional inverted index.

A passage is cut into windows of consecutive words.  Each window is looked up by its rarest
word only: the index stores where that word stands in the corpus, with the words around it,
so shifting a posting by the word's offset in the window gives the one place where the window
can be, and the other words are compared there.  Frequent words never form lists.

All steps are DataFrame functions.  Texts are read twice and not shuffled, unless the terms of
the passages are too many to send to all executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docsync.llm.storage import stored

#: Consecutive words of a passage that must occur together.
WINDOW = 10
#: Terms of up to so many bytes are sent to all executors; more are joined in a shuffle.
BROADCAST_BYTES = 16 << 20
#: All but digits, letters and characters beyond ASCII, once A-Z are a-z.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The term under which the index keeps the number of words of each document.
_LENGTH = ""


def words_of(text: str) -> Column:
    """The words of a text with A-Z in lower case; null and wordless texts have none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _few(terms: DataFrame, limit: int) -> bool:
    """Whether ``terms (term)`` stay below ``limit`` bytes, with 48 more for each as a row."""
    return (terms.agg(F.sum(F.octet_length("term") + 48)).first()[0] or 0) <= limit


def passage_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(item_id, window, window_id)`` for ``items (item_id, text)``; a shorter passage is one window."""
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, size))).alias("window"))
        .distinct()
        .withColumn("window_id", F.xxhash64("window"))
    )


def build_index(docs: DataFrame, terms: DataFrame, reach: int = WINDOW - 1, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Postings ``(doc_id, text_hash, term, position, around, offset)`` of ``terms (term)`` in ``docs``.

    ``around`` holds the term with up to ``reach`` words on either side, ``position`` the
    place of the first of them and ``offset`` that of the term among them.  One more posting
    per row of ``docs``, under the empty term, has the number of words as its position.
    """
    wanted = terms.select("term").union(docs.sparkSession.range(1).select(F.lit(_LENGTH).alias("term"))).distinct()
    with_words = F.concat(F.array(F.lit(_LENGTH)), words_of("text")).alias("words")
    key = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    tokens = key.select("doc_id", "text_hash", with_words).select("*", F.posexplode("words").alias("at", "term"))
    if _few(wanted, broadcast_bytes):
        found = tokens.join(F.broadcast(wanted), "term")
    else:
        # Only the places of terms go through the large join; each text moves once.
        texts = key.groupBy("text_hash").agg(F.first("text").alias("text")).select("text_hash", with_words)
        found = tokens.drop("words").join(wanted, "term").join(texts, "text_hash")
    first = F.greatest(F.col("at") - reach, F.lit(1))
    inside = F.col("at") > 0
    return found.select(
        "doc_id",
        "text_hash",
        "term",
        F.when(inside, first).otherwise(F.size("words") - 1).alias("position"),
        F.when(inside, F.slice("words", first + 1, F.col("at") + reach - first + 1)).alias("around"),
        F.when(inside, F.col("at") - first).alias("offset"),
    )


def rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(window_id, window, term, offset)``: the word of each window that ``docs`` have least often.

    Windows with a word that no document has are left out: they cannot occur.
    """
    in_windows = windows.select("window_id", "window").distinct().select("window_id", "window", F.posexplode("window").alias("offset", "term"))
    vocabulary = stored(in_windows.select("term").distinct(), "vocabulary")
    if _few(vocabulary, BROADCAST_BYTES):
        vocabulary = F.broadcast(vocabulary)
    counts = docs.select(F.explode(words_of("text")).alias("term")).join(vocabulary, "term").groupBy("term").count()
    return (
        in_windows.join(counts, "term")
        .groupBy("window_id", "window")
        .agg(F.min(F.struct("count", "term", "offset")).alias("rarest"), F.count("*").alias("found"))
        .where(F.col("found") == F.size("window"))
        .select("window_id", "window", "rarest.term", "rarest.offset")
    )


def find_matches(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, window_id, start, length, exact)`` for each place where a window may be.

    ``exact`` tells a phrase from a proximity match, whose words all stand within reach of
    the rarest one, in any order.  ``start`` is the position of a phrase's first word.
    """
    near = index.where(F.col("term") != _LENGTH).join(anchors.withColumnRenamed("offset", "shift"), "term")
    begin = F.col("offset") - F.col("shift")
    phrase = F.when(begin >= 0, F.slice("around", begin + 1, F.size("window")) == F.col("window")).otherwise(False)
    return (
        near.withColumn("exact", phrase)
        .where(F.col("exact") | (F.size(F.array_except("window", "around")) == 0))
        .select("doc_id", "text_hash", "window_id", (F.col("position") + begin).alias("start"), F.size("window").alias("length"), "exact")
    )


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each row of ``docs (doc_id, text)`` stands in passages of ``items (item_id, text)``.

    Returns ``doc_id, n_words, n_hit`` (words within an occurring window), ``n_items`` (items
    with such windows), ``items_sha256`` (their ids, sorted as text and comma-joined),
    ``contaminated``, ``n_near`` (items with a proximity match only) and ``text_hash``.  Null
    texts have no words.  Repeated rows and null ids each give a row; items without an id
    count as one named by empty text.  Without items nothing is contaminated.
    """
    windows = stored(passage_windows(items, size).withColumn("item_id", F.coalesce("item_id", F.lit(""))), "windows")
    anchors = stored(rarest_terms(docs, windows), "anchors")
    index = stored(build_index(docs, anchors, size - 1), "postings")
    matches = stored(find_matches(index, anchors), "matches")

    key = ["doc_id", "text_hash"]
    # A document's matches are at most its words times the passages in it.
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hit = (
        matches.where("exact")
        .groupBy(*key, "start")
        .agg(F.max("length").alias("length"))
        .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy(*key)
        .agg(F.sum(F.greatest(end - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    )
    found = (
        matches.select(*key, "window_id", "exact")
        .join(windows.select("window_id", "item_id"), "window_id")
        .groupBy(*key, "item_id")
        .agg(F.max("exact").alias("exact"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("ids"), F.sum(F.when(F.col("exact"), 0).otherwise(1)).alias("n_near"))
    )
    same = lambda other: F.col("d.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (F.col("d.text_hash") == F.col(f"{other}.text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.where(F.col("term") == _LENGTH).select(*key, F.col("position").cast("long").alias("n_words")).alias("d")
        .join(hit.alias("h"), same("h"), "left")
        .join(found.alias("f"), same("f"), "left")
        .select(
            "d.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "d.text_hash",
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no window of ``items`` occurs, with all their columns."""
    bad = find_contamination(docs, items, size).where("contaminated").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left_anti")


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them?"""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_contamination(docs, items).drop("text_hash")

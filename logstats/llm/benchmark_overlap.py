"""Finds benchmark items inside training texts with a distributed positional index.

The index holds, for the rarest words of the benchmark, where they stand in the training texts. Two rare words of every window
of an item must stand at the same distance in a text as in the item; intersecting their offset-adjusted positions
leaves few places, which are then compared word by word. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.llm.stored import store_table

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. Null has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # ``lower`` is much faster than ``translate``, but would also change letters beyond ASCII.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _windows(words: str, width: int) -> Column:
    """All runs of ``width`` neighbouring words, or the whole of a shorter array."""
    last = F.greatest(F.size(words) - width, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda s: F.slice(words, s + 1, width))


def _anchors(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """The two rarest words of each window of each item: ``(item_key, item_pos, term)``."""
    vocabulary = store_table(items.select(F.explode("item_words").alias("term")).distinct(), "benchmark_words")
    counts = docs.select(F.explode("words").alias("term")).join(vocabulary, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = items.select("item_key", F.posexplode("item_words").alias("item_pos", "term"))
    ranked = places.join(counts, "term", "left").groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("all"))
    rarest = lambda window: F.slice(F.array_sort(F.transform(window, lambda w: F.struct(w.n, w.item_pos, w.term))), 1, 2)
    windows = F.transform(_windows("all", width), rarest)
    return ranked.select("item_key", F.explode(F.array_distinct(F.flatten(windows))).alias("w")).select("item_key", "w.item_pos", "w.term")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 8, near_share: float = 0.6,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """What every text of ``docs`` repeats of the benchmark: ``(id, text_key, n_words, n_hit, items, near_items)``.

    A window is ``width`` consecutive words of an item, or a whole shorter item. ``n_hit`` counts the text's words that lie in an
    occurrence of a window, and ``items`` lists the ids of the items with such windows as sorted strings. ``near_items`` adds
    proximity: items of which at least ``near_share`` of the rare words (three or more) stand within ``slop`` words of
    their places, as in an edited copy. There is one row for each row of ``docs``; ``text_key`` tells texts with the same id
    apart. Null and empty texts have no words, and items without words match nothing.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    split = texts.select("id", "text_key", text_words(F.col("text")).alias("words"))
    items = benchmark.select(F.coalesce(benchmark[item_col].cast("string"), F.lit("")).alias("item"), text_words(benchmark[item_text_col]).alias("item_words"))
    items = items.where(F.size("item_words") > 0).withColumn("item_key", F.xxhash64("item", "item_words")).dropDuplicates(["item_key"])
    items = store_table(items, "benchmark_items")
    anchors = store_table(_anchors(split, items, width), "benchmark_anchors")

    tokens = split.select("id", "text_key", F.posexplode("words").alias("pos", "term"))
    postings = store_table(
        tokens.join(anchors, "term").select("id", "text_key", "item_key", "item_pos", (F.col("pos") - F.col("item_pos")).alias("shift")), "benchmark_postings")

    key = ["id", "text_key", "item_key"]
    same_shift = postings.groupBy(*key, "shift").agg(F.count(F.lit(1)).alias("anchors"))
    places = same_shift.join(items, "item_key").where(F.col("anchors") >= F.least(F.lit(2), F.size("item_words")))
    # Neighbouring shifts come from repeated words. Each run of them is one place, so that their number stays small.
    run = F.col("shift") - F.row_number().over(Window.partitionBy(*key).orderBy("shift"))
    runs = places.select(*key, "shift", run.alias("run")).groupBy(*key, "run").agg(F.min("shift").alias("shift"), F.max("shift").alias("last_shift"))
    several = F.when(F.col("last_shift") > F.col("shift"), F.array_distinct(_windows("item_words", width)))
    places = runs.join(items, "item_key").select("id", "text_key", F.struct("item", "item_words", "shift", "last_shift", several.alias("windows")).alias("place"))
    places = places.groupBy("id", "text_key").agg(F.collect_list("place").alias("places"))

    sizes = anchors.groupBy("item_key").agg(F.count(F.lit(1)).alias("n_anchors"))
    spot = F.floor(F.col("shift") / slop)
    near = postings.withColumn("spot", F.explode(F.array(spot, spot + 1))).groupBy(*key, "spot", "item_pos").agg(F.lit(1).alias("one"))
    near = near.groupBy(*key, "spot").agg(F.count("one").alias("found")).join(sizes, "item_key")
    near = near.where(F.col("found") >= F.greatest(F.lit(3), F.col("n_anchors") * near_share)).join(items.select("item_key", "item"), "item_key")
    near = near.groupBy("id", "text_key").agg(F.array_sort(F.collect_set("item")).alias("near_items"))
    none = F.lit(None)
    found = places.select("id", "text_key", "places", none.cast("array<string>").alias("near_items")).unionByName(
        near.select("id", "text_key", none.cast(places.schema["places"].dataType).alias("places"), "near_items"))
    found = found.groupBy(F.col("id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.first("places", ignorenulls=True).alias("places"), F.first("near_items", ignorenulls=True).alias("near_items"))

    # Texts are split again after the join: moved whole, they take less room than as arrays of words.
    joined = texts.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    joined = joined.withColumn("words", text_words(F.col("text")))

    def occurrences(place: Column) -> Column:
        """First words, in the text, of the item's windows that occur at this place."""
        length = F.least(F.lit(width), F.size(place["item_words"]))
        first = F.greatest(F.lit(0), place["shift"])
        last = F.least(F.size(place["item_words"]) + place["last_shift"], F.size("words")) - length
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.expr("cast(array() as array<int>)"))
        here = lambda s: F.slice("words", s + 1, length)
        aligned = F.filter(starts, lambda s: here(s) == F.slice(place["item_words"], s - place["shift"] + 1, length))
        anywhere = F.filter(starts, lambda s: F.array_contains(place["windows"], here(s)))
        found = F.when(place["windows"].isNull(), aligned).otherwise(anywhere)
        return F.transform(found, lambda s: F.struct(s.alias("start"), length.alias("length")))

    hits = F.filter(F.transform("places", lambda p: F.struct(p["item"].alias("item"), occurrences(p).alias("at"))), lambda h: F.size(h["at"]) > 0)
    checked = joined.select("id", "text_key", F.size("words").cast("bigint").alias("n_words"), hits.alias("hits"), "near_items")
    words = F.flatten(F.transform("hits", lambda h: F.flatten(F.transform(h["at"], lambda a: F.sequence(a["start"], a["start"] + a["length"] - 1)))))
    none = F.expr("cast(array() as array<string>)")
    return checked.select(
        F.col("id").alias(id_col), "text_key", "n_words", F.coalesce(F.size(F.array_distinct(words)).cast("bigint"), F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))), none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text repeats no window of a benchmark item; null and empty texts stay."""
    found = find_overlaps(docs, benchmark, width, id_col=id_col, text_col=text_col).where("n_hit > 0")
    found = found.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col].cast("string")) == found["_key"])
    return docs.join(found, same, "left_anti")

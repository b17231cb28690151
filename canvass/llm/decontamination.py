"""Benchmark passages in training documents, found with a positional inverted index.

The index lists, for every word of the benchmark, where the training documents have it. A window of
consecutive benchmark words is looked up by its rarest words: their lists are shifted by the words'
offsets in the window and intersected, which leaves few places. Those are compared word by word
with the text, so only exact passages count. The same lists also give looser matches, where the rare
words stand close to their expected places.

All steps are DataFrame expressions. The index is written once to the shared checkpoint folder.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.tables import corpus_table, stored
from canvass.operators.lookups import checked_broadcast

WINDOW_WORDS = 10
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of at most four numbers, so a broadcast stays below 32 MB.
BROADCAST_ROWS = 1_000_000
#: Words by which a near passage may be longer or shorter between its rare words.
SLACK_WORDS = 3


def words_of(text: Column) -> Column:
    """Words of a text: letters A-Z in lower case, digits and everything beyond ASCII."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), NOT_A_WORD), "")


def _postings(docs: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """``(term, row, at)``: every place of a benchmark word in the documents."""
    vocabulary = items.select(F.explode("words").alias("word")).select(
        F.xxhash64("word").alias("term")).distinct()
    tokens = docs.select("row", F.posexplode(words_of(F.col(text))).alias("at", "word"))
    return tokens.select(F.xxhash64("word").alias("term"), "row", "at").join(
        checked_broadcast(vocabulary, BROADCAST_ROWS), "term")


def _rare_words(items: DataFrame, postings: DataFrame, window: int, each: int = 2,
                absent: bool = True) -> DataFrame:
    """``(item, term, place)`` of the ``each`` rarest words of each window of each item. Words that no
    document has are the rarest, or with ``absent=False`` are passed over."""
    counts = postings.groupBy("term").agg(F.count("*").alias("uses"))
    places = items.select("item", "n", F.posexplode("words").alias("place", "word")).select(
        "item", "n", "place", F.xxhash64("word").alias("term"))
    rated = places.join(checked_broadcast(counts, BROADCAST_ROWS), "term", "left" if absent else "inner").groupBy(
        "item", "n").agg(F.sort_array(F.collect_list(F.struct(
            "place", F.coalesce("uses", F.lit(0)).alias("uses"), "term"))).alias("rated"))
    rarest = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("rated") - window, F.lit(0))),
        lambda i: F.slice(F.sort_array(F.transform(
            F.slice("rated", i + 1, window),
            lambda x: F.struct(x["uses"].alias("uses"), x["place"].alias("place"),
                               x["term"].alias("term")))), 1, each)))
    return rated.select("item", F.explode(F.array_distinct(rarest)).alias("r")).select(
        "item", "r.term", "r.place")


def _benchmark_items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct item texts with their words; items without words can't occur anywhere."""
    words = benchmark.select(F.col(item).cast("string").alias("item_id"),
                             words_of(F.col(text)).alias("words"))
    return words.where(F.size("words") > 0).distinct().select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", "words",
        F.size("words").alias("n"))


def build_index(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(items, postings)``: the distinct texts of the benchmark and the places of their words in the documents,
    both written once. ``docs`` needs a column ``row`` that identifies its rows."""
    items = stored(_benchmark_items(benchmark, item, item_text), "benchmark-items")
    return items, stored(_postings(docs, items, text), "postings")


def find_passages(docs: DataFrame, index: tuple[DataFrame, DataFrame], text: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """``(row, item_id, begin, end)``: word ranges of the documents that equal a window of an item.

    ``docs`` are those of the index, with their column ``row``. A window has ``window`` consecutive
    words of an item; a shorter item is one window. Overlapping windows of one item at one place
    come as one row with all their starts in ``begins``."""
    items, postings = index
    rare = checked_broadcast(_rare_words(items, postings, window), BROADCAST_ROWS)
    shifted = postings.join(rare, "term").select(
        "row", "item", (F.col("at") - F.col("place")).alias("shift"), "place")
    lengths = checked_broadcast(items.select("item", "n"), BROADCAST_ROWS)
    candidates = shifted.groupBy("row", "item", "shift").agg(
        F.count_distinct("place").alias("met")).join(lengths, "item").where(
        F.col("met") >= F.least(F.lit(2), "n")).select("row", "item", "shift", "n")
    candidates = stored(candidates, "passage-candidates")
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    pieces = docs.select("row", text).join(
        checked_broadcast(candidates, BROADCAST_ROWS), "row").select(
        "row", "item", "shift", skipped.alias("skipped"),
        F.slice(words_of(F.col(text)), F.greatest(F.col("shift"), F.lit(0)) + 1,
                F.col("n") - skipped).alias("piece"))
    size = F.least(F.lit(window), F.col("n"))
    agreed = F.array_join(F.transform("words", lambda w, i: F.when(
        F.get("piece", i - F.col("skipped")) == w, "1").otherwise("0")), "")
    compared = pieces.join(items, "item").select("row", "item_id", "shift", "n",
                                                 size.alias("size"), agreed.alias("agreed"))
    begins = F.filter(F.sequence(F.lit(0), F.col("n") - F.col("size")), lambda i: F.substr(
        "agreed", i + 1, F.col("size")) == F.repeat(F.lit("1"), F.col("size")))
    return compared.select("row", "item_id", "size", F.transform(
        begins, lambda i: i + F.col("shift")).alias("begins")).where(F.size("begins") > 0)


def find_near_passages(index: tuple[DataFrame, DataFrame], slack: int, window: int = WINDOW_WORDS,
                       least: int = 3) -> DataFrame:
    """``(row, item_id, begin)``: places where at least ``least`` of the rare words of an item stand
    within ``slack`` words of their expected distance, whatever is between them. An item of fewer
    words needs all of them."""
    items, postings = index
    rare = checked_broadcast(_rare_words(items, postings, window, least, False), BROADCAST_ROWS)
    shift, width = F.col("at") - F.col("place"), 2 * max(slack, 1)
    zones = F.array(F.struct(F.lit(0).alias("grid"), F.floor(shift / width).alias("zone")),
                    F.struct(F.lit(1).alias("grid"), F.floor((shift + slack) / width).alias("zone")))
    met = postings.join(rare, "term").select(
        "row", "item", "place", shift.alias("shift"), F.explode(zones).alias("zone")).groupBy(
        "row", "item", "zone").agg(F.count_distinct("place").alias("met"),
                                   F.min("shift").alias("begin"))
    return met.join(items, "item").where(F.col("met") >= F.least(F.lit(least), "n")).select(
        "row", "item_id", "begin").distinct()


def _keyed(docs: DataFrame, added: list[str], text: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` without the columns that will be added but with a key of the text, and keys and texts alone."""
    key = F.xxhash64(text)
    return (docs.select(*[c for c in docs.columns if c not in added], key.alias("_text_key")),
            docs.select(key.alias("row"), text))


def measure_near_passages(docs: DataFrame, benchmark: DataFrame, slack: int = SLACK_WORDS,
                          text: str = "text", item: str = "item_id", item_text: str = "text",
                          window: int = WINDOW_WORDS,
                          index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``docs`` plus ``n_near_items`` and ``near_items_sha256``: the items of which a text has a passage
    at least nearly, with words changed, added or left out. Ids are digested as in
    :func:`measure_contamination`; existing columns of these names are replaced. ``index`` is one that
    :func:`index_of_texts` has built for the same tables."""
    added = ["n_near_items", "near_items_sha256"]
    keyed, _ = _keyed(docs, added, text)
    index = index or index_of_texts(docs, benchmark, text, item, item_text)
    near = stored(find_near_passages(index, slack, window).groupBy(
        "row").agg(F.sort_array(F.collect_set("item_id")).alias("ids")).select(
        F.col("row").alias("_text_key"), F.size("ids").cast("long").alias(added[0]),
        F.sha2(F.array_join("ids", ","), 256).alias(added[1])), "near-passages")
    return keyed.join(checked_broadcast(near, BROADCAST_ROWS // 4), "_text_key", "left").drop(
        "_text_key").withColumns({
            added[0]: F.coalesce(added[0], F.lit(0)),
            added[1]: F.coalesce(added[1], F.sha2(F.lit(""), 256))})


def index_of_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The index of :func:`build_index` by which equal texts share their places."""
    return build_index(_keyed(docs, [], text)[1], benchmark, text, item, item_text)


def measure_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                          item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                          index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside benchmark windows), ``n_items`` and
    ``items_sha256`` (of the ids of items that occur, sorted as strings and joined by commas) and
    ``contaminated`` (``n_hit`` above 0); existing columns of these names are replaced.

    A null text has no words. Rows with the same text share one answer. An item without an id still
    counts as a hit, but can't be listed. ``index`` is one that :func:`index_of_texts` has built for the same
    tables."""
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    keyed, texts = _keyed(docs, added, text)
    index = index or index_of_texts(docs, benchmark, text, item, item_text)
    found = stored(find_passages(texts, index, text, window), "passages")
    places = found.select("row", F.explode("begins").alias("begin"), "size").distinct().select(
        "row", F.explode(F.sequence(F.col("begin"), F.col("begin") + F.col("size") - 1)).alias("at"))
    hits = places.distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = found.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    results = checked_broadcast(hits.join(items, "row").select(
        F.col("row").alias("_text_key"), "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ","), 256).alias("items_sha256")), BROADCAST_ROWS // 4)
    nothing = F.sha2(F.lit(""), 256)
    return keyed.withColumn("n_words", F.size(words_of(F.col(text))).cast("long")).join(
        results, "_text_key", "left").drop("_text_key").withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0)), "n_items": F.coalesce("n_items", F.lit(0)),
            "items_sha256": F.coalesce("items_sha256", nothing),
            "contaminated": F.coalesce(F.col("n_hit") > 0, F.lit(False))})


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark words in every document, and the items it has at least nearly."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    benchmark = corpus_table(spark, base_dir, "benchmark")
    index = index_of_texts(docs, benchmark)
    exact = measure_contamination(docs, benchmark, index=index)
    return measure_near_passages(exact, benchmark, index=index).drop("text")

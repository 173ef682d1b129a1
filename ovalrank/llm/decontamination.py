"""Find benchmark texts inside training documents by winnowed fingerprints, in Spark functions only.

A fingerprint is the hash of a few words. Of every run of neighbouring hashes the smallest
is kept, on both sides alike, so a shared span of ``window`` words always leaves a common
fingerprint while most hashes are never joined. Hits are then extended: each window of the
item around the fingerprint is compared with the document's words at the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.llm.tables import read_table, small_side, stored

#: Digits, letters and all characters beyond ASCII. Java looks single characters up in one table, but tests ranges one by one.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"

#: Words of a fingerprint for windows that are longer.
GRAM = 5

#: Low bits of a fingerprint that hold its word position; a text has fewer words than 2 ** 28.
PLACE_BITS = 28


def word_hashes(text: Column) -> Column:
    """Hash of each word of a text, in order, with A-Z as a-z; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>"))


def coarse_hashes(text: Column) -> Column:
    """As ``word_hashes``, but in lower case beyond ASCII, too: much faster, and equal words stay equal."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(F.lower(w))), F.array().cast("array<long>"))


def _range(start: Column | int, count: Column) -> Column:
    """``count`` numbers from ``start``; none if ``count`` is not positive."""
    start = F.lit(start) if isinstance(start, int) else start
    return F.when(count > 0, F.sequence(start, start + count - 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """``texts`` (with ``words``, see ``coarse_hashes``) with a row per winnowed ``gram`` and its ``place``."""
    width = min(GRAM, window)
    hashed = texts.withColumn("grams", F.transform(
        _range(0, F.size("words") - width + 1),
        lambda i: F.shiftleft(F.shiftright(F.xxhash64(*[F.get("words", i + k) for k in range(width)]), PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))))
    if window > width:
        hashed = hashed.withColumn("grams", F.array_distinct(F.transform(
            _range(0, F.size("grams") - (window - width)), lambda i: F.least(*[F.get("grams", i + k) for k in range(window - width + 1)]))))
    # Not explode: Spark would filter by size first, and work out the hashes anew for each word.
    return (hashed.withColumn("gram", F.explode_outer("grams")).drop("grams").where(F.col("gram").isNotNull())
            .withColumn("place", F.col("gram").bitwiseAND((1 << PLACE_BITS) - 1).cast("int"))
            .withColumn("gram", F.shiftright("gram", PLACE_BITS)))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Per fingerprint of an item, each window around it: steps back to its start, and its hash."""
    back = _range(0, F.lit(window - min(GRAM, window) + 1))
    start = F.col("place") - F.col("back")
    return (fingerprints(items, window).withColumn("back", F.explode(back))
            .where((start >= 0) & (start + window <= F.size("words")))
            .select("gram", "back", "item", F.xxhash64(F.slice("exact", start + 1, window)).alias("hash")).distinct())


def find_benchmark_texts(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """(id, n_words, hits, items) for every document.

    ``hits`` are the ascending positions of the words that lie in an occurrence of a window
    of an item, ``items`` the ids of those items. A window is ``window`` consecutive words
    of an item; an item of fewer words, but not none, is one window.

    Null, empty and blank texts have no words: as documents they have no hits, as items
    they never occur. Items without id are skipped; repeated items count once. Document ids
    are distinct. Other columns are ignored. Without items every document is clean.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(items.where(F.col(item_col).isNotNull())
                   .select(F.col(item_col).alias("item"), coarse_hashes(F.col(item_text_col)).alias("words"),
                           word_hashes(F.col(item_text_col)).alias("exact"))
                   .where(F.size("words") > 0), "items")
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]  # at most ``window`` numbers
    hashed = texts.select("id", coarse_hashes(F.col("text")).alias("words"))
    found = None
    for length in sorted(lengths) or [window]:
        targets = items.where(F.least(F.size("words"), F.lit(window)) == length)
        targets = small_side(stored(_item_windows(targets, length), "item_windows"))
        hits = (fingerprints(hashed, length).select("id", "gram", "place").join(targets, "gram")
                .where("place >= back").select("id", F.struct((F.col("place") - F.col("back")).alias("start"),
                                                              F.lit(length).alias("length"), "hash", "item").alias("hit")))
        found = hits if found is None else found.unionByName(hits)
    found = small_side(stored(found.groupBy("id").agg(F.collect_set("hit").alias("found")), "hits"), 20_000)

    same = F.filter("found", lambda h: F.xxhash64(F.slice("words", h["start"] + 1, h["length"])) == h["hash"])
    covered = F.flatten(F.transform("found", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    none = F.array()
    return (texts.join(found, "id", "left").select("id", "found", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
                    F.when(F.col("found").isNotNull(), word_hashes(F.col("text"))).alias("words"))
            .select("id", "n_words", F.when(F.col("found").isNotNull(), same).alias("found"))
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce(F.sort_array(F.array_distinct(covered)), none.cast("array<int>")).alias("hits"),
                    F.coalesce(F.array_distinct(F.transform("found", lambda h: h["item"])),
                               none.cast(f"array<{items.schema['item'].dataType.simpleString()}>")).alias("items")))


def contaminated_documents(spark, folder: str) -> DataFrame:
    """How much of each text of ``documents`` stands in ``benchmark``, and a digest of the items found."""
    found = find_benchmark_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))

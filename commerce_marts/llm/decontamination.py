"""Benchmark decontamination: questions found again even with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus, stored

#: Units of measure and money that may follow a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "lb", "oz", "ml", "l",
         "s", "sec", "min", "h", "hr", "hours", "minutes", "seconds", "days", "weeks", "years",
         "usd", "eur", "dollars", "euros", "cents", "percent", "metres", "meters", "miles", "litres"]

#: Words that often begin a sentence and are no names.
OPENERS = ["The", "This", "That", "These", "Those", "There", "Then", "They", "He", "She", "It", "We", "You", "His", "Her",
           "Its", "Their", "Our", "Your", "My", "If", "In", "On", "At", "By", "For", "From", "To", "Of", "With", "Without",
           "After", "Before", "During", "When", "While", "Where", "Which", "What", "Who", "Whose", "Why", "How", "Is", "Are",
           "Was", "Were", "Do", "Does", "Did", "Can", "Could", "Will", "Would", "Should", "Has", "Have", "Had", "Each", "Every",
           "All", "Some", "Any", "Both", "One", "Two", "Three", "An", "And", "But", "Or", "So", "As", "Not", "No", "Now", "Later",
           "Find", "Calculate", "Compute", "Determine", "Solve", "Given", "Suppose", "Let", "Write", "Explain", "Choose"]

#: First characters of words that fill a slot: number, name, unit.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"

#: Joins the parts of one value, as in 1,200 or Mary Ann.
JOINT = "\u00B7"

#: ASCII characters other than letters, digits and the marks; general and CJK punctuation.
BETWEEN_WORDS = r"[\x00\x04-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\u2000-\u206F\u3000-\u303F]+"

WINDOW = 5
#: Words by which neighbouring parts of a question may be shifted against each other.
SLACK = 3


def marked_words(text: Column) -> Column:
    """Lower-case words; numbers, names and units keep their value behind a type mark.

    A name is a capitalised word that is none of the ``OPENERS``. A number with its separators is
    one word, and so is a run of names.
    """
    text = F.regexp_replace(text, r"(?<=\p{N}),(?=\p{N}{3}(?!\p{N}))", "")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,:/'\u00A0\u2019\u202F](?=\p{N})", JOINT)
    text = F.regexp_replace(
        text, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}-])(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(OPENERS)})(?!\p{{L}}))", NAME)
    text = F.regexp_replace(text, rf"(?: {NAME}|-(?=\p{{Lu}}))(?<={NAME}[\p{{L}}-]{{1,40}}(?: {NAME}|-))", JOINT)
    text = F.regexp_replace(text, rf"(?=\p{{N}})(?<![\p{{L}}\p{{N}}{JOINT}])", NUMBER)
    text = F.regexp_replace(text, rf"(?i)({NUMBER}[\p{{N}}{JOINT}]+ ?)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])",
                            f"$1 {UNIT}$2")
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def with_windows(texts: DataFrame) -> DataFrame:
    """Add ``words`` and ``windows`` to rows with ``text``; a NULL text has none.

    ``windows`` are hashes of ``WINDOW`` consecutive words with slot values left out, built from hashes of
    one, two and four words. The last bit of a hash tells whether a plain word is among them; a window
    of slots only, as in a table of numbers, is hashed with its values, or all such windows
    would be one. A shorter sequence has one hash for the whole, values included. Each step is a column of its
    own, so that it is computed once.
    """
    def marked(hashed: Column, plain: Column) -> Column:
        return hashed.bitwiseAND(F.lit(-2)).bitwiseOR(plain)

    def joined(left: str, right: str, ahead: int) -> Column:
        n = F.greatest(F.size(right) - ahead, F.lit(0))
        return F.zip_with(F.slice(left, 1, n), F.slice(right, ahead + 1, n), lambda x, y: marked(
            F.xxhash64(x, y), x.bitwiseOR(y).bitwiseAND(F.lit(1))))

    return texts.withColumn("words", marked_words(F.coalesce("text", F.lit("")))) \
        .withColumn("one", F.transform("words", lambda w: F.when(w < "\x04", marked(
            F.xxhash64(F.substring(w, 1, 1)), F.lit(0))).otherwise(marked(F.xxhash64(w), F.lit(1))))) \
        .withColumn("two", joined("one", "one", 1)) \
        .withColumn("four", joined("two", "two", 2)) \
        .withColumn("five", joined("four", "one", 4)) \
        .withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform("five", lambda h, at: F.when(
            h.bitwiseAND(F.lit(1)) == 0, F.xxhash64(F.slice("words", at + 1, F.lit(WINDOW)))).otherwise(h)))
                    .when(F.size("words") > 0, F.array(F.xxhash64("words")))
                    .otherwise(F.array().cast("array<bigint>"))) \
        .drop("one", "two", "four", "five")


def slot_values(at: Column) -> Column:
    """The values in the slots of the window of ``words`` that begins at ``at``."""
    return F.filter(F.slice("words", at + 1, F.lit(WINDOW)), lambda w: w < "\x04")


def alignments(hits: DataFrame) -> DataFrame:
    """Ways in which an item may lie in a document: ``places`` of its windows.

    ``hits`` has the matching windows of each ``id`` and ``item``, by ``diagonal``, and the values ``found`` in them. Each
    diagonal is one way. Diagonals at most ``SLACK`` words apart are also merged into one,
    which bridges inserted and missing words; a window that several of them hold is
    placed by the fullest.
    """
    key = ["id", "item", "n_windows"]
    by_shift = Window.partitionBy("id", "item").orderBy("diagonal")
    before = F.lag("diagonal").over(by_shift)
    diagonals = hits.select(*key, F.explode_outer("hits").alias("hit")).groupBy(*key, "hit.diagonal").agg(
        F.sort_array(F.collect_set(F.struct("hit.at", (F.col("hit.at") + F.col("hit.diagonal")).alias("pos"), "hit.found"))).alias("places")) \
        .withColumn("starts", F.coalesce(F.col("diagonal") - before > SLACK, F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("starts").over(by_shift))
    merged = diagonals.groupBy(*key, "span").agg(F.sort_array(F.collect_list(
        F.struct(F.size("places").alias("n"), "places")), asc=False)["places"].alias("parts")) \
        .where(F.size("parts") > 1) \
        .select(*key, F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0], lambda held, part: F.concat(
            held, F.filter(part, lambda place: ~F.array_contains(held["at"], place["at"])))).alias("places"))
    return diagonals.select(*key, "places").unionByName(merged)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               min_share: float = 0.5) -> DataFrame:
    """Find benchmark items that stand in documents, also with other slot values.

    Texts become templates: numbers, names and units are replaced by their type. Windows
    of ``WINDOW`` template words are joined by hash, and a document leaks an item if one
    alignment, see ``alignments``, holds ``min_share`` of the item's windows and fills its slots
    consistently: where the question repeats a value, the document repeats one too.

    Returns one row per document and item: ``id``, ``item``, ``share`` of the item's
    windows found, ``first_word`` and ``same_values`` (false for a re-parameterised
    copy). NULL and empty texts match nothing. Items shorter than a window match only a
    document that consists of the same words. Repeated ids are read as one.

    Texts are read once: a window brings its values along, and not the words of its document, of which
    a long document with many matches would hold as many copies.
    """
    items = stored(with_windows(benchmark.select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))).where("size(windows) > 0")
        .select("item", F.transform("windows", lambda _, at: slot_values(at)).alias("asked"), "windows"), "benchmark_items")
    windows = stored(items.select("item", F.size("windows").alias("n_windows"),
                                  F.posexplode_outer("windows").alias("at", "window")), "benchmark_windows")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spots = F.transform("windows", lambda window, pos: F.struct(
        pos.alias("pos"), window.alias("window"), slot_values(pos).alias("found")))
    hits = with_windows(texts).select("id", F.explode_outer(spots).alias("spot")).select("id", "spot.*") \
        .join(windows, "window") \
        .select("id", "item", "n_windows", F.struct(
            "at", (F.col("pos") - F.col("at")).alias("diagonal"), "found").alias("hit"))
    enough = F.col("n_windows") * min_share
    # All windows of an item together, wherever they stand, bound what one alignment holds.
    shared = stored(hits.groupBy("id", "item", "n_windows").agg(F.collect_set("hit").alias("hits"))
                    .where(F.size(F.array_distinct(F.col("hits")["at"])) >= enough), "leak_candidates")
    aligned = stored(alignments(shared).where(F.size("places") >= enough), "alignments")

    slots, first = F.col("slots"), F.array_min("places")
    filled = F.flatten(F.transform("places", lambda place: F.zip_with(
        F.get("asked", place["at"]), place["found"], lambda a, f: F.struct(a.alias("asked"), f.alias("found")))))
    return aligned.join(items.drop("windows"), "item") \
        .withColumn("slots", F.array_distinct(filled)) \
        .where(F.size(F.array_distinct(slots["asked"])) == F.size(slots)) \
        .groupBy("id", "item").agg(F.max(F.struct(
            (F.size("places") / F.col("n_windows")).alias("share"), (first["at"] - first["pos"]).alias("before"),
            F.forall("slots", lambda s: s["asked"] == s["found"]).alias("same_values"))).alias("best")) \
        .select("id", "item", "best.share", (-F.col("best.before")).alias("first_word"), "best.same_values")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    A row without an id is checked under no name and stays.
    """
    leaking = stored(find_leaks(docs, benchmark, id_col, text_col).select(F.col("id").alias(id_col)).distinct(),
                     "leaking_ids")
    return docs.join(leaking, id_col, "left_anti")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    leaks = find_leaks(read_corpus(spark, source_dir, "documents"),
                       read_corpus(spark, source_dir, "benchmark"))
    return leaks.withColumnsRenamed({"id": "doc_id", "item": "item_id"})

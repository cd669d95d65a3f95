"""Boilerplate lines: lines that stand on too large a share of one site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus, stored, text_or_empty

#: Elements whose content is not text, and tags that end a line of it.
HIDDEN = r"(?is)<(script|style|head|template|noscript)\b.*?</\1\s*>|<!--.*?-->"
LINE_TAGS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]"
             r"|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>|[\r\n]+")


#: Words in a window, least window hashes kept of a text, and those by which copies are looked for.
WINDOW, SKETCH, KEYS = 5, 32, 4
COPY_SIMILARITY = 0.8


def line_keys(text: Column) -> Column:
    """A 64-bit key per line, surrounding white space ignored."""
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def drop_site_boilerplate(docs: DataFrame, site_col: str, text_col: str = "text",
                          max_ratio: float = 0.1, min_pages: int = 3,
                          counted: DataFrame | None = None) -> DataFrame:
    """Remove lines found on more than ``max_ratio`` of their site's pages.

    A page counts once for each different line it holds, and every page counts for its site, so an
    error page behind many addresses goes. A line must also stand on ``min_pages`` pages: on a small site one
    page, or one found at two addresses, exceeds any ratio. Blank lines stay. Returns ``docs`` with the same columns and rows, only
    ``text_col`` shortened; a NULL text stays NULL, and pages without a site form one.
    ``counted`` are the pages that lines are counted on, if not all of ``docs``.

    A site has at most (lines per page / ``max_ratio``) such lines, so each site's
    list is short. Counting is a partial aggregate, and only the lists meet the texts:
    broadcast while their stored size is small, otherwise by a join whose hot sites
    adaptive execution splits.
    """
    blank = F.xxhash64(F.lit(""))
    pages = (docs if counted is None else counted).select(
        F.col(site_col).alias("site"),
        F.array_distinct(line_keys(text_or_empty(text_col))).alias("lines"))
    seen = pages.select("site", F.explode_outer("lines").alias("line")) \
        .where(F.col("line") != blank) \
        .groupBy("site", "line").agg(F.count("*").alias("pages_with_line")) \
        .where(F.col("pages_with_line") >= min_pages)
    totals = pages.groupBy(F.col("site").alias("total_site")).agg(F.count("*").alias("site_pages"))
    lists = stored(
        seen.join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .where(F.col("pages_with_line") > max_ratio * F.col("site_pages"))
        .groupBy("site").agg(F.collect_list("line").alias("boilerplate_lines")),
        "boilerplate")

    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page"))
    page, text = own["page"], own["page"][text_col]
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(
        F.col("boilerplate_lines"), F.xxhash64(F.trim(line))))
    cleaned = F.when(F.col("boilerplate_lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return own.join(lists, page[site_col].eqNullSafe(lists["site"]), "left").select(*[
        cleaned.alias(c) if c == text_col else page[c].alias(c) for c in docs.columns])


def with_sketch(texts: DataFrame, text_col: str) -> DataFrame:
    """Add ``sketch``: the ``SKETCH`` least hashes of the windows of ``WINDOW`` words in the text.

    Windows are hashed from hashes of one, two and four words, each a column of its own so that it
    is computed once. A shorter text counts as one window; one without words has no sketch.
    """
    def joined(left: str, right: str, ahead: int) -> Column:
        n = F.greatest(F.size(right) - ahead, F.lit(0))
        return F.zip_with(F.slice(left, 1, n), F.slice(right, ahead + 1, n), lambda x, y: F.xxhash64(x, y))

    return texts.withColumn("one", F.transform(
        F.array_remove(F.split(F.lower(text_or_empty(text_col)), r"[\x20\x09-\x0D]+"), ""), lambda word: F.xxhash64(word))) \
        .withColumn("two", joined("one", "one", 1)) \
        .withColumn("four", joined("two", "two", 2)) \
        .withColumn("five", joined("four", "one", WINDOW - 1)) \
        .withColumn("sketch", F.when(F.size("one") >= WINDOW, F.slice(F.sort_array(F.array_distinct("five")), 1, SKETCH))
                    .when(F.size("one") > 0, F.array(F.xxhash64("one")))) \
        .drop("one", "two", "four", "five")


def further_copies(docs: DataFrame, site_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of pages that are near copies of a page with a smaller id on the same site, as ``id``.

    Copies share most of their word windows, and so some of the least hashes. Pages meet the first page with the same
    hash, and both sketches estimate how many of their windows are equal; from ``COPY_SIMILARITY`` on the page is a copy.
    Pages without words are no copies, and neither are rows without an id.
    """
    # Filtered once stored: a filter on sketches would compute each of them twice.
    pages = stored(with_sketch(docs.select(F.col(site_col).alias("site"), F.col(id_col).alias("id"), F.col(text_col)), text_col)
                   .select("site", "id", "sketch"), "page_sketches").where("id IS NOT NULL AND sketch IS NOT NULL")
    keys = pages.select(F.xxhash64("site").alias("site"), "id", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    firsts = stored(keys.groupBy("site", "key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").drop("last"), "first_pages")
    pairs = keys.join(firsts, ["site", "key"]).where("first < id").select("id", "first").distinct()
    met = pairs.join(pages.select("id", "sketch"), "id") \
        .join(pages.select(F.col("id").alias("first"), F.col("sketch").alias("first_sketch")), "first")
    least = F.slice(F.sort_array(F.array_union("sketch", "first_sketch")), 1, SKETCH)
    shared = F.array_intersect(F.array_intersect(least, "sketch"), "first_sketch")
    return met.where(F.size(shared) >= COPY_SIMILARITY * F.size(least)).select("id").distinct()


def page_text(html: Column) -> Column:
    """Visible text of a page, one line per block element."""
    pieces = F.split(F.regexp_replace(html, HIDDEN, "\n"), LINE_TAGS)
    lines = F.transform(pieces, lambda piece: F.trim(F.regexp_replace(piece, "<[^>]*>", "")))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def pages_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text of every web page without its site's navigation, adverts and other repeated lines."""
    pages = read_corpus(spark, source_dir, "pages").select(
        "page_id", F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#:]*)", 1)).alias("host"),
        page_text(F.col("html")).alias("text"))
    return drop_site_boilerplate(pages, "host")

"""Mixing sources to target weights: whole blocks of words apportioned by Sainte-Lague quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import WORD, read_corpus, word_count

BLOCK_WORDS = 16
SHARD_WORDS = 250_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   max_copies: int) -> DataFrame:
    """Target words per source from ``sizes`` (one row per source: source, source_size).

    Sources in code point order, NULL last, take ``weights`` in turn. Together they get
    ``share`` of all words; no source more than ``max_copies`` times its size, and what
    that frees goes to the others by weight. Sources fill up in order of size over
    weight, so running sums along that order find the full ones at once.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * float(max_copies)
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    full = F.col("full")
    rest = (F.col("total") - F.coalesce(F.sum(F.when(full, F.col("limit"))).over(everything), F.lit(0.0))) \
        / F.sum(F.when(~full, F.col("weight"))).over(everything)
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)) \
        .withColumn("limit", limit) \
        .withColumn("total", share * F.sum("source_size").over(everything)) \
        .withColumn("full", F.col("limit") / F.col("weight") <= level) \
        .withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("weight") * rest)) \
        .select("source", "source_size", "target")


def apportion(parties: DataFrame, weight: str, seats: Column, among: list[str]) -> DataFrame:
    """Add integer ``quota``: ``seats`` shared out by ``weight`` within each group of ``among``.

    Every party first gets the whole part of its exact share. The seats left, fewer than
    there are parties, go to the highest Sainte-Lague quotients weight / (quota + 1/2).
    """
    group = Window.partitionBy(*among)
    exact = F.try_divide(F.col(weight) * F.col("seats"), F.sum(weight).over(group))
    order = group.orderBy((F.col(weight) / (F.col("quota") + 0.5)).desc(), F.xxhash64(*parties.columns))
    left = F.col("seats") - F.sum("quota").over(group)
    return parties.withColumn("seats", seats) \
        .withColumn("quota", F.coalesce(F.floor(exact), F.lit(0))) \
        .withColumn("left", left) \
        .withColumn("quota", F.col("quota") + (F.row_number().over(order) <= F.col("left")).cast("long")) \
        .drop("seats", "left")


def picks_before(block: Column) -> Column:
    """How often the mix takes any of the first ``block`` blocks of a shard.

    The quota is spread evenly over the shard's blocks from a seeded start, so each
    block is taken either the whole part of quota / blocks times or once more.
    """
    return F.floor((block * F.col("quota") + F.col("start")) / F.col("blocks"))


def block_of(position: Column) -> Column:
    return F.floor(position / BLOCK_WORDS)


def words_before(position: Column) -> Column:
    """Words that the mix takes from the first ``position`` words of a shard."""
    block = block_of(position)
    here = picks_before(block + 1) - picks_before(block)
    return picks_before(block) * BLOCK_WORDS + (position - block * BLOCK_WORDS) * here


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1),
             share: float = 1.5, max_copies: int = 2, seed: int = 17) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    Documents are dealt by a seeded hash into shards of about ``SHARD_WORDS`` words of
    one source, and laid end to end there in seeded order. The mix is made of blocks of
    ``BLOCK_WORDS`` words: sources get blocks by their targets, and shards get their
    source's blocks by their size. Large sources have many shards, so no task holds one
    source; only the short tables of sources and shards are ranked as a whole.

    Returns one row per document: ``id``, ``source``, ``size``, ``source_size``,
    ``target``, ``taken``, and where it stands in its shard (``first_word``, ``blocks``,
    ``quota``, ``start``). ``taken`` counts repeats and is at most ``max_copies`` times
    the size. Texts that are NULL or blank have size 0 and give nothing; NULL sources
    form one source. A repeated row counts as a document of its own.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_copies)
    blocks_in_all = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    sources = apportion(targets, "target", blocks_in_all, []) \
        .withColumnRenamed("source", "of_source").withColumnRenamed("quota", "source_quota")
    dealt = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))) \
        .drop("of_source") \
        .withColumn("order", F.xxhash64(F.lit(seed), "id")) \
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "id"),
                                    F.ceil((F.col("source_size") + 1) / SHARD_WORDS)))
    shards = apportion(
        dealt.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size")),
        "shard_size", F.col("source_quota"), ["source"]) \
        .withColumn("blocks", F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))) \
        .select(F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "blocks",
                F.least("quota", max_copies * F.col("blocks")).alias("quota"),
                F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks")).alias("start"))
    in_order = Window.partitionBy("source", "shard").orderBy("order", "id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return dealt.withColumn("end", F.sum("size").over(in_order)) \
        .withColumn("first_word", F.col("end") - F.col("size")) \
        .join(shards, F.col("source").eqNullSafe(F.col("in_source"))
              & (F.col("shard") == F.col("in_shard"))) \
        .withColumn("taken", words_before(F.col("end")) - words_before(F.col("first_word"))) \
        .select("id", "source", "size", "source_size", "target", "taken",
                "first_word", "blocks", "quota", "start")


def mixed_texts(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_copies: int = 2) -> DataFrame:
    """The mix itself: the words taken of each document, one row per copy.

    Returns the columns of ``docs`` plus ``copy`` (1 for the first pass over a document)
    and ``taken_words``. White space before a kept word is kept with it. Documents of
    which nothing is taken have no row. ``plan`` is that of ``plan_mix`` over ``docs``.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    where = plan.where("taken > 0").select("id", "first_word", "blocks", "quota", "start")

    def taken(copy: int) -> Column:
        def picked(_, index):
            block = block_of(F.col("first_word") + index)
            return picks_before(block + 1) - picks_before(block) >= copy
        return F.struct(F.lit(copy).alias("copy"), F.filter("words", picked).alias("words"))

    joined = own.join(where, own["doc"][id_col].eqNullSafe(where["id"])).withColumn(
        "words", F.regexp_extract_all(own["doc"][text_col], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)))
    copies = joined.select("doc", F.explode_outer(F.array(*[taken(c + 1) for c in range(max_copies)])).alias("part")) \
        .where(F.size("part.words") > 0)
    return copies.select(
        *[F.array_join("part.words", "").alias(c) if c == text_col else F.col("doc")[c].alias(c)
          for c in docs.columns if c not in ("copy", "taken_words")],
        F.col("part.copy").alias("copy"), F.size("part.words").cast("long").alias("taken_words"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a 5:2:1 mix of the sources takes, half as large again as the corpus."""
    plan = plan_mix(read_corpus(spark, source_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")

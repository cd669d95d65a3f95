"""Licence notices: rolling word pairs vote for diagonals between a document and known wordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus, stored, text_or_empty

#: Short phrases that name a licence; each place where one stands counts.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: Wordings of licence notices, found also when a few words differ, and the words that tell them apart.
NOTICES = [
    ("licensed under the gnu general public license version 3", "gpl-3", "3"),
    ("licensed under the gnu general public license version 2", "gpl-2", "2"),
    ("gnu lesser general public license", "lgpl", "lesser"),
    ("gnu affero general public license", "agpl", "affero"),
    ("licensed under the apache license version 2 0", "apache-2.0", "apache 2"),
    ("licensed under cc by nc", "cc-by-nc", "cc nc"),
    ("licensed under cc by sa", "cc-by-sa", "cc sa"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by", "commons attribution"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "mit", ""),
    ("redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met", "bsd", ""),
    ("this source code form is subject to the terms of the mozilla public license", "mpl", "mozilla"),
    ("permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted", "isc", ""),
    ("this is free and unencumbered software released into the public domain", "unlicense", ""),
]

#: What separates words: ASCII characters that are neither letters nor digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def words_in_order(wording: Column, text: Column) -> Column:
    """How many words of ``wording`` stand in ``text`` in the same order: their longest common subsequence."""
    def next_row(row: Column, word: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.size(wording)), F.array(F.lit(0)), lambda new, i: F.concat(
            new, F.array(F.greatest(F.element_at(new, -1), F.get(row, i),
                                    F.get(row, i - 1) + (F.get(wording, i - 1) == word).cast("int")))))

    return F.element_at(F.aggregate(text, F.array_repeat(F.lit(0), F.size(wording) + 1), next_row), -1)


def with_pairs(texts: DataFrame) -> DataFrame:
    """Add ``pairs``, 64-bit hashes of the rolling word pairs of ``text``."""
    n = F.greatest(F.size("words") - 1, F.lit(0))
    return texts.withColumn("words", words_of(text_or_empty("text"))).withColumn("pairs", F.zip_with(
        F.slice("words", 1, n), F.slice("words", 2, n), lambda a, b: F.xxhash64(a, b))).drop("words")


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of the phrases and notices with its position, and the notices' telling words."""
    templates = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"),
                 F.lit(i < len(PHRASES)).alias("is_phrase"), words_of(F.lit(text)).alias("wording"),
                 words_of(F.lit("".join(telling))).alias("telling"))
        for i, (text, label, *telling) in enumerate(PHRASES + NOTICES)])
    return with_pairs(spark.range(1).select(F.explode_outer(templates).alias("t")).select("t.*")) \
        .select("template", "label", "is_phrase", "wording", "telling", F.size("pairs").alias("n_pairs"),
                F.posexplode_outer("pairs").alias("at", "pair"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_share: float = 0.8, slack: int = 3) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    Every rolling word pair is joined to the positions where the wordings hold it. A hit
    votes for its diagonal, the document position less the wording's. A phrase stands
    where a diagonal has all its pairs. For notices, diagonals at most ``slack`` words
    apart are merged, which bridges inserted or missing words. A merged span with enough
    pairs is read again, and counts if it holds ``min_share`` of the wording's words in
    order, among them those that tell the notice from others, and is not stretched to
    more than half as many pairs again.

    Returns one row per span: ``id``, ``label``, ``is_phrase``, ``first_word``,
    ``last_word`` (positions from 0) and ``share`` of the wording found. Texts that are
    NULL, empty or of one word have no spans. Rows that repeat an id are read as one.
    """
    pairs = with_pairs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))) \
        .select("id", F.posexplode_outer("pairs").alias("pos", "pair"))
    wordings = stored(template_pairs(docs.sparkSession), "wordings")
    hits = pairs.join(wordings.drop("wording", "telling"), "pair")
    key = ["id", "template", "label", "is_phrase", "n_pairs"]
    diagonals = hits.groupBy(*key, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("found"), F.min("pos").alias("first"), F.max("pos").alias("last"))

    phrases = diagonals.where("is_phrase and size(found) = n_pairs")
    by_place = Window.partitionBy("id", "template").orderBy("diagonal", "first")
    apart = (F.col("diagonal") - F.lag("diagonal").over(by_place) > slack) \
        | F.lag("diagonal").over(by_place).isNull()
    # Each word that differs costs two pairs at most.
    n_words = F.col("n_pairs") + 1
    enough = F.col("n_pairs") - 2 * F.floor((1 - min_share) * n_words + 1e-9)
    spans = diagonals.where("not is_phrase") \
        .withColumn("starts", apart.cast("int")) \
        .withColumn("span", F.sum("starts").over(by_place)) \
        .groupBy(*key, "span").agg(
            F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
            F.min("first").alias("first"), F.max("last").alias("last"),
            F.greatest(F.min("diagonal"), F.lit(0)).alias("begin"), (F.max("diagonal") + n_words).alias("end")) \
        .where(F.size("found") >= enough) \
        .where(F.col("last") - F.col("first") < 1.5 * F.col("n_pairs") + slack)
    spans = stored(spans.drop("found"), "notice_spans")
    read = docs.select(F.col(id_col).alias("id"), words_of(text_or_empty(text_col)).alias("words")) \
        .join(spans, "id") \
        .withColumn("words", F.slice("words", F.col("begin") + 1, F.greatest(F.col("end") - F.col("begin"), F.lit(0)))) \
        .join(F.broadcast(wordings.select("template", "wording", "telling").distinct()), "template")
    notices = read.where(F.size(F.array_except("telling", "words")) == 0) \
        .withColumn("share", words_in_order(F.col("wording"), F.col("words")) / n_words) \
        .where(F.col("share") >= min_share) \
        .groupBy("id", "template", "label", "is_phrase", "first", "last").agg(F.max("share").alias("share"))
    columns = ["id", "label", "is_phrase", F.col("first").alias("first_word"), (F.col("last") + 1).alias("last_word")]
    return phrases.select(*columns, F.lit(1.0).alias("share")).unionByName(notices.select(*columns, "share"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document, with the places of the plain phrases."""
    docs = read_corpus(spark, source_dir, "documents")
    phrase = F.col("is_phrase")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(of)), ",")

    found = scan_licenses(docs).groupBy(F.col("id").alias("doc_id")).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("share").alias("score"))
    n_words = F.size(words_of(text_or_empty("text"))).cast("long")
    return docs.select("doc_id", n_words.alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))

"""Licence notices in text, found by diagonal voting.

Every pair of neighbouring words is hashed and joined to the places where the pair
stands in a notice. A match votes for the offset between its place in the text and
its place in the notice: a verbatim notice puts all its votes on one offset, and an
edited one spreads them over neighbouring offsets, which are merged before the span is
verified. Short phrases must match word for word.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import table_path

#: Phrases that must stand word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Wording of licence notices, and their labels; small edits are allowed.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Share of a notice's word pairs that its merged offsets must hold.
MIN_SHARE = 0.75
#: Offsets at most so far apart belong to one notice with words added or left out.
MAX_SHIFT = 2

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for a null."""
    # The Kelvin sign is the one other letter whose lower case is plain ASCII.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def notice_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of every phrase and notice, with its place there."""
    rows = []
    for number, (text, label, exact) in enumerate(
            [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()]):
        words = text.split()
        rows += [(number, label, exact, len(words) - 1, place, *pair)
                 for place, pair in enumerate(zip(words, words[1:], strict=False))]
    table = spark.createDataFrame(
        rows, "notice int, label string, exact boolean, pairs int, place int, first string, second string")
    return table.withColumn("pair", F.xxhash64("first", "second")).drop("first", "second")


def license_votes(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Matches per document row, notice and offset.

    Each document row also gives one row with a null notice, so none is lost.
    """
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_words(F.col("text")).alias("words"))
    # The last element pairs the last word with nothing; it stands for the document itself.
    pairs = words.select(
        "doc_id", "row", F.size("words").cast("bigint").alias("n_words"),
        F.posexplode(F.concat(
            F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                        lambda word, i: F.xxhash64(word, F.get("words", i + 1))),
            F.array(F.lit(None).cast("bigint")))).alias("at", "pair"))
    places = notice_pairs(docs.sparkSession, phrases, notices)
    own = docs.sparkSession.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in places.dtypes])
    # A few hundred rows at most: the word pairs of the notices listed above.
    found = pairs.join(F.broadcast(places.union(own)), pairs["pair"].eqNullSafe(places["pair"])).drop("pair")
    return (found.repartition("row")
            .groupBy("row", "notice", (F.col("at") - F.col("place")).cast("bigint").alias("offset"))
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.max("label").alias("label"),
                 F.max("exact").alias("exact"), F.max("pairs").alias("pairs"), F.count("*").alias("votes"),
                 F.min("at").alias("first_at"), F.max("at").alias("last_at")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document row with the licences that its text names.

    Returns doc_id, n_words, n_base (places of word-for-word phrases), first_word and
    last_word (their first and last start, counted in words from 0), base_labels and
    labels (sorted, comma-joined) and score, the largest share of a notice that was found.
    A null or empty text has no words, places or labels. Repeated rows each give a row.
    """
    votes = license_votes(docs, phrases, notices)
    in_notice = Window.partitionBy("row", "notice").orderBy("offset")
    votes = votes.withColumn("step", (F.col("offset") - F.lag("offset").over(in_notice) > MAX_SHIFT).cast("int"))
    votes = votes.withColumn("run", F.when(~F.col("exact"), F.sum(F.coalesce("step", F.lit(0))).over(in_notice))
                             .otherwise(F.col("offset")))
    spans = votes.groupBy("row", "notice", "run").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.max("label").alias("label"),
        F.max("exact").alias("exact"), F.max("pairs").alias("pairs"), F.sum("votes").alias("votes"),
        F.min("offset").alias("offset"), (F.max("last_at") - F.min("first_at") + 1).alias("span"))
    # Votes of a run that is longer than the notice are diluted by the excess.
    share = F.when(F.col("notice").isNotNull(), F.least(F.lit(1.0), F.col("votes") / F.greatest("pairs", "span")))
    spans = spans.withColumn("share", share)
    base = F.col("exact") & (F.col("votes") == F.col("pairs"))
    labelled = base | (~F.col("exact") & (F.col("share") >= MIN_SHARE))

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("offset"))).alias("first_word"),
        F.max(F.when(base, F.col("offset"))).alias("last_word"), joined(base).alias("base_labels"),
        joined(labelled).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every row of ``documents``."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))

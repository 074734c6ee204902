"""Find licences in files with a positional index of rare words.

Built from Spark SQL functions only.  Notices of common licences are indexed
by word and position.  The licence words that stand in a file look up that
index; common English words are left out, so what remains has a high inverse
document frequency.  Postings that agree on where a notice would begin in the
file vote for it together, also if they differ by a few words that were added
or left out.  A notice is found if enough of its index words vote, all words of
its key phrase among them and for the same place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.quality_rules import let
from tidewater.llm.rows import ascii_lower, whole_text

#: Phrases that name a licence wherever they stand.
PHRASES: Mapping[str, str] = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Label, key phrase and notice of each licence, as lower-case words.
NOTICES: tuple[tuple[str, str, str], ...] = (
    (
        "mit",
        "hereby granted free",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("mit", "released under the mit license", "released under the mit license"),
    (
        "apache-2",
        "apache license version 2",
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license",
    ),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    (
        "gpl",
        "gnu general public license",
        "you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation",
    ),
    ("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    (
        "lgpl",
        "gnu lesser general public license",
        "under the terms of the gnu lesser general public license as published by the free software foundation",
    ),
    (
        "bsd",
        "binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
    ),
    (
        "mpl-2",
        "mozilla public license",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "cc-by",
        "creative commons attribution 4",
        "licensed under a creative commons attribution 4 0 international license",
    ),
    (
        "cc-by-nc",
        "creative commons attribution noncommercial",
        "licensed under a creative commons attribution noncommercial 4 0 international license",
    ),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    (
        "isc",
        "copy modify",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
)
#: Words too common in English to be looked up.
COMMON = frozenset(
    "a all and any are as by can for in is it may not of or that the this to under use with without you".split()
)
#: Share of a notice's index words that must agree on its place.
MIN_VOTES = 0.7
#: Words that may be added to a notice, or left out, on either side of its key phrase.
MAX_SHIFT = 5


def index_rows() -> list[tuple[str, int, int, bool, int, int]]:
    """Postings ``word, notice, at, is_key``, with the notice's number of index words and of key words."""
    rows = []
    for number, (_, key, notice) in enumerate(NOTICES):
        words = notice.split()
        first = len(f" {notice} ".split(f" {key} ")[0].split())
        places = [i for i, w in enumerate(words) if w not in COMMON]
        keys = {i for i in places if first <= i < first + len(key.split())}
        rows += [(words[i], number, i, i in keys, len(places), len(keys)) for i in places]
    return rows


def word_list(text: Column) -> Column:
    """Runs of ASCII letters, digits and any other characters beyond ASCII, with A-Z in lower case."""
    spaced = F.regexp_replace(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.split(spaced, " "), "")


def standing_at(words: Column, place: Column, phrase: str) -> Column:
    """Whether the words of ``phrase`` stand in ``words`` from ``place`` (from 0) on."""
    found = F.lit(True)
    for k, word in enumerate(phrase.split()):
        found = found & F.coalesce(F.get(words, place + k) == word, F.lit(False))
    return found


def phrase_places(words: Column) -> Column:
    """Array of structs ``place``, ``label`` for each phrase of PHRASES."""

    def at(word: Column, place: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            label = F.when((word == phrase.split()[0]) & standing_at(words, place, phrase), name).otherwise(label)
        return F.when(label.isNotNull(), F.struct(place.alias("place"), label.alias("label")))

    return F.array_compact(F.transform(words, at))


def notices_found(docs: DataFrame) -> DataFrame:
    """``d``, ``t``, ``found`` (labels) and ``share`` of each document that holds a notice; ``d`` and ``t`` name it."""
    index = docs.sparkSession.createDataFrame(
        index_rows(), "word string, notice int, at int, is_key boolean, n_words int, n_keys int"
    )
    labels = F.array(*[F.lit(label) for label, _, _ in NOTICES])
    rare = sorted({row[0] for row in index_rows()})
    hits = F.array_compact(
        F.transform(word_list(F.col("text")), lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("place"))))
    )
    votes = (
        docs.select(F.col("doc_id").alias("d"), F.xxhash64("text").alias("t"), F.explode(hits).alias("hit"))
        .join(F.broadcast(index), F.col("hit.word") == F.col("word"))
        .groupBy("d", "t", "notice", (F.col("hit.place") - F.col("at")).alias("start"))
        .agg(
            F.collect_set("at").alias("words"),
            F.size(F.collect_set(F.when(F.col("is_key"), F.col("at")))).alias("keys"),
            F.first("n_words").alias("n_words"),
            F.first("n_keys").alias("n_keys"),
        )
    )
    near = Window.partitionBy("d", "t", "notice").orderBy("start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    votes = votes.withColumn("votes", F.size(F.array_distinct(F.flatten(F.collect_list("words").over(near)))))
    return (
        votes.filter((F.col("keys") == F.col("n_keys")) & (F.col("votes") >= MIN_VOTES * F.col("n_words")))
        .groupBy("d", "t")
        .agg(
            F.collect_set(F.get(labels, F.col("notice"))).alias("found"),
            F.max(F.col("votes") / F.col("n_words")).alias("share"),
        )
    )


def scan_licenses(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Licences named or quoted in each document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of the PHRASES), ``first_word`` and ``last_word`` (smallest and largest of
    these places, words counted from 0; null without any), ``base_labels``
    (licences of the phrases), ``labels`` (with those of the notices found) and
    ``score`` (1 with a phrase, else the largest share of a notice found).

    A null text is an empty one.  Rows that agree in id and text get equal
    results, also with null ids.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))

    def measured(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), phrase_places(words).alias("places"))

    base = rows.select(
        "doc_id", F.xxhash64("text").alias("text_key"), let(word_list(F.col("text")), measured).alias("m")
    ).select("doc_id", "text_key", "m.*")
    places, label = F.col("places.place"), F.array_distinct(F.col("places.label"))
    found = F.coalesce(F.col("found"), F.array().cast("array<string>"))
    notices = notices_found(rows)
    return base.join(
        notices, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")), "left"
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(label), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(label, found)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )

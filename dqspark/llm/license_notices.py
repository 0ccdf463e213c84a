"""License notices in documents, by an exact set-similarity join with sentences of known notices.

A text is cut into overlapping blocks of words.  A block meets a template when it holds
at least a given share of the template's distinct words.  All words that occur in templates are put in
order of how many documents hold them, rarest first, and three filters then find every such block without comparing it
with all templates:

* *prefix*: a block that meets a template holds one of its rarest words, so only these are looked up;
* *length*: the block holds enough template words at all;
* *position*: enough words follow the first common one in both orders.

Phrases are templates that have to be met in full and whose words must also stand side by side.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .decontaminate import words

#: Words of a block, and how many words lie between the starts of two blocks.
BLOCK, STRIDE = 32, 16


@dataclass(frozen=True)
class Template:
    """A sentence of a notice, or with ``exact`` a phrase that has to stand as it is; at most 17 words."""

    label: str
    text: str
    exact: bool = False


#: Short notices and the first sentences of long ones.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", "this work is licensed under a creative commons attribution license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)

_INDEX = "label string, exact boolean, phrase array<string>, tokens array<string>, need int, token string, place int"


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def words_by_rarity(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The given words in order of the number of ``texts`` (column ``words``) that hold them; ties in string order."""
    found = texts.select(F.explode(F.array_intersect(_strings(vocabulary), F.col("words"))).alias("word")).groupBy("word").count()
    counts = {r.word: r["count"] for r in found.collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def prefix_index(templates: Sequence[Template], order: Sequence[str], percent: int) -> list[tuple]:
    """A row for each template and each of its rarest words that a block could meet it by."""
    rank, rows = {word: k for k, word in enumerate(order)}, []
    for template in templates:
        phrase = template.text.split()
        tokens = sorted(set(phrase), key=rank.__getitem__)
        need = len(tokens) if template.exact else -(-percent * len(tokens) // 100)
        rows += [(template.label, template.exact, phrase, tokens, need, token, place)
                 for place, token in enumerate(tokens[:len(tokens) - need + 1])]
    return rows


def find_notices(docs: DataFrame, templates: Sequence[Template], percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every document.

    ``phrases`` lists ``at, label`` of each place of an exact template, ``notices`` lists ``at, label, share`` of each block that holds at
    least ``percent`` of another template's words; places count words from 0.  Null and empty texts have no words and no
    matches.  Rows equal in id and text give one row; other columns are not read.
    """
    for template in templates:
        if not 1 <= len(template.text.split()) <= BLOCK - STRIDE + 1:
            raise ValueError(f"a template has 1 to {BLOCK - STRIDE + 1} words: {template.text!r}")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_id"), words(F.col(text_col)).alias("words"))
    order = words_by_rarity(texts, sorted({word for t in templates for word in t.text.split()}))
    rows = prefix_index(templates, order, percent)
    # A few rows for each template, whatever the size of the corpus.
    index = F.broadcast(docs.sparkSession.createDataFrame(rows, _INDEX))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRIDE))
    blocks = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, BLOCK).alias("words")))
    reachable = F.arrays_overlap("words", _strings(sorted({row[5] for row in rows})))
    each = texts.select("doc_id", "text_id", F.size("words").cast("long").alias("n_words"), F.explode_outer(F.when(reachable, blocks)).alias("block"))
    # The intersection keeps the order of its first argument: rarest words first.
    known = each.select("*", F.array_intersect(_strings(order), F.col("block.words")).alias("known"))
    # Words are numbered from 1; entry 0 keeps documents that have no match.
    entries = F.concat(_strings([""]), F.coalesce("known", _strings([])))
    probes = known.select("doc_id", "text_id", "n_words", "block", "known", F.posexplode(entries).alias("at", "token"))
    rest = F.least(F.size("known") - F.col("at") + 1, F.size("tokens") - F.col("place"))
    shared = F.size(F.array_intersect("known", "tokens"))
    matched = (probes.join(index, "token", "left").where("at = 0 or label is not null")
               .withColumn("met", (F.size("known") >= F.col("need")) & (rest >= F.col("need")) & (shared >= F.col("need"))))
    # A phrase counts in the block in whose first half it starts.
    own = F.sequence(F.lit(1), F.least(F.size("block.words"), F.lit(STRIDE)))
    places = F.transform(F.filter(own, lambda i: F.slice("block.words", i, F.size("phrase")) == F.col("phrase")),
                         lambda i: F.struct((F.col("block.start") + i - 1).cast("long").alias("at"), "label"))
    notice = F.struct(F.col("block.start").cast("long").alias("at"), "label", (shared / F.size("tokens")).alias("share"))
    return (matched.groupBy("doc_id", "text_id").agg(
                F.max("n_words").alias("n_words"), F.flatten(F.collect_set(F.when(F.col("met") & F.col("exact"), places))).alias("phrases"),
                F.collect_set(F.when(F.col("met") & ~F.col("exact"), notice)).alias("notices"))
            .select("doc_id", "n_words", F.array_sort(F.array_distinct("phrases")).alias("phrases"), F.array_sort("notices").alias("notices")))

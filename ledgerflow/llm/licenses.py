"""Detect license notices with an exact set-similarity join, using only DataFrame operations.

A *block* is a span of text up to a blank line or a line that ends a sentence, so a notice wrapped
over several lines stays together. A block matches a template if it contains enough of the
template's distinct words. Words are ranked by ascending corpus frequency, and the length, prefix
and positional filters of Xiao, Wang, Lin and Yu (2008) then prune the candidate pairs to verify,
with no false negatives.

The texts are read once. Only counts and words in the template vocabulary are retained.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from ledgerflow.llm.rows import column, store, text_or_empty

MIN_CONTAINMENT = 0.8

# License names, matched wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices and distinctive sentences from the license texts. A match may miss 20% of a
# template's words, so a template distinguished from other licenses by one word has at most four.
TEMPLATES = (
    ("agpl", "GNU Affero"),
    ("apache", "under the Apache License"),
    ("apache", "www.apache.org/licenses"),
    ("apache", "Licensed to the Apache Software Foundation (ASF)"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("boost", "Boost Software License, Version"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("bsd", "under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc", "Creative Commons Attribution 4.0 International License"),
    ("cc", "Licensed under CC BY"),
    ("cc-nc", "CC BY-NC"),
    ("cc-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-sa", "CC BY-SA"),
    ("cc-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "the terms of the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software with or without fee",
    ),
    ("lgpl", "GNU Lesser"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "Mozilla Public License"),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# All non-alphanumeric ASCII characters. Java matches an explicit list faster than ranges.
_SEPARATORS = "[{}]+".format(
    "".join(f"\\x{n:02x}" for n in range(128) if not chr(n).isalnum())
)
_BLOCK_END = r"[.!?\n][ \t\r]*\n"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Templates are broadcast, so their total size is capped.
_MAX_TEMPLATE_WORDS = 100_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    phrases: Mapping[str, str] = PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, ``n_words``, phrase ``mentions`` and license ``notices``.

    A mention has the index of its first ``word`` and a ``label``. A notice has the indices of a
    ``block`` and its matching ``template``, that template's ``label`` and the ``containment``.
    Both arrays are sorted, use zero-based indices and are empty for null or empty text. Duplicate
    rows and null IDs are allowed, and other columns are ignored.
    """
    word_sets = [(label, set(_tokenize(text))) for label, text in templates]
    sizes = [len(words) for _, words in word_sets]
    if not (sizes and min(sizes) > 0 and sum(sizes) <= _MAX_TEMPLATE_WORDS):
        raise ValueError(
            f"Templates need a word each, and at most {_MAX_TEMPLATE_WORDS} in all"
        )
    if not 0 < min_containment <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))

    scanned_docs = store(_scan_documents(docs, vocabulary, phrases, id_col, text_col))
    blocks = scanned_docs.select("row", posexplode("blocks").alias("block", "words"))
    notice = struct("block", "template", "label", "containment")
    notices = (
        _match_blocks_to_templates(blocks, word_sets, vocabulary, min_containment)
        .groupBy("row")
        .agg(sort_array(collect_set(notice)).alias("notices"))
    )
    return scanned_docs.join(notices, "row", "left").select(
        col("id").alias(id_col),
        "n_words",
        "mentions",
        coalesce("notices", array()).alias("notices"),
    )


def _tokenize(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATORS, text.translate(_TO_LOWER)) if word]


def _scan_documents(
    docs: DataFrame,
    vocabulary: list[str],
    phrases: Mapping[str, str],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Assign row IDs and extract each text's word count, mentions and template words per block."""

    def tokenize_block(block: Column) -> Column:
        return array_remove(split(block, _SEPARATORS), "")

    def filter_to_vocabulary(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    lowercase_text = translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = transform(split(lowercase_text, _BLOCK_END), tokenize_block)
    tokenized_docs = docs.select(column(id_col).alias("id"), blocks.alias("blocks"))
    return tokenized_docs.withColumn("words", flatten("blocks")).select(
        monotonically_increasing_id().alias("row"),
        "id",
        size("words").cast("long").alias("n_words"),
        _find_mentions(col("words"), phrases).alias("mentions"),
        transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty_mentions = array().cast("array<struct<word: long, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase),
        )
        mentions = transform(
            starts,
            lambda pos: struct(
                pos.cast("long").alias("word"), lit(label).alias("label")
            ),
        )
        return when(array_contains(words, max(phrase, key=len)), mentions).otherwise(
            empty_mentions
        )

    mentions_per_phrase = [
        find_phrase(_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    return sort_array(concat(empty_mentions, *mentions_per_phrase))


def _match_blocks_to_templates(
    blocks: DataFrame,
    templates: list[tuple[str, set]],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Return block-template pairs that meet the threshold, with one row per shared prefix word."""
    # Safe to collect: there is at most one row per word in the template vocabulary.
    word_counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (word_counts.get(word, 0), word)
    )
    rank_by_word = {word: rank for rank, word in enumerate(words_by_frequency, start=1)}

    min_overlaps = [
        math.ceil(round(threshold * len(words), 9)) for _, words in templates
    ]
    template_structs = [
        struct(
            lit(index).alias("template"),
            lit(label).alias("label"),
            lit(min_overlap).alias("need"),
            lit(sorted(map(rank_by_word.get, words)))
            .cast("array<long>")
            .alias("wanted"),
        )
        for index, ((label, words), min_overlap) in enumerate(
            zip(templates, min_overlaps)
        )
    ]
    # Prefix filter: sets with ``need`` common words share one outside each set's last ``need - 1``.
    template_prefixes = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*template_structs)))
        .select(
            "*", _explode_prefix("wanted", col("need")).alias("wanted_place", "rank")
        )
    )
    ranks = transform(
        "words", lambda word: array_position(lit(words_by_frequency), word)
    )
    block_prefixes = (
        blocks.filter(size("words") >= min(min_overlaps))
        .select("row", "block", sort_array(ranks).alias("held"))
        .select(
            "*",
            _explode_prefix("held", lit(min(min_overlaps))).alias("held_place", "rank"),
        )
    )
    length_filter = size("held") >= col("need")
    positional_filter = expr(
        "least(size(held) - held_place, size(wanted) - wanted_place) >= need"
    )
    return (
        block_prefixes.join(broadcast(template_prefixes), "rank")
        .filter(length_filter & positional_filter)
        .withColumn("shared", size(array_intersect("held", "wanted")))
        .filter("shared >= need")
        .withColumn("containment", col("shared") / size("wanted"))
    )


def _explode_prefix(ranks_col: str, min_overlap: Column) -> Column:
    return posexplode(
        F.slice(ranks_col, 1, greatest(size(ranks_col) - min_overlap + 1, lit(0)))
    )

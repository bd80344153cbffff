"""Find licence notices in texts.

A positional index lists the rarest words of each notice, those found in the fewest documents, with their positions in it.
Where a file holds such a word, the notice would begin so many words before, and its other words are compared at
their relative positions. A notice is present if its key phrases are complete and enough of its words, weighted by
rarity, stand in place. The index lists so many words of a notice that the others weigh too little to
reach that share without one of them, so no place is missed.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.expressions import with_value

SHARE = 0.8  # of a notice's weight that must stand in place


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a licence notice, and the phrases in it that must be complete.

    A `base` notice is a phrase that names a licence; it must be complete and is counted.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


NOTICES = [
    Notice("gpl", "gnu general public license", base=True),
    Notice("apache", "apache license", base=True),
    Notice("cc-by", "cc by", base=True),
    Notice("mit", "mit license", base=True),
    Notice("apache-2.0", "apache license version 2 0", ("apache license version 2 0",)),
    Notice("cc-by-nc", "cc by nc", ("cc by nc",)),
    Notice("cc-by-sa", "cc by sa", ("cc by sa",)),
    Notice("gpl-3.0", "gnu general public license version 3", ("gnu general public license version 3",)),
    Notice("agpl", "gnu affero general public license", ("gnu affero general public license",)),
    Notice("lgpl", "gnu lesser general public license", ("gnu lesser general public license",)),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
                  "license as published by the free software foundation", ("free software foundation", "redistribute it and or modify it")),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
           ("except in compliance with the license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction",
           ("permission is hereby granted free of charge", "without restriction")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                  "following conditions are met", ("redistribution and use in source and binary forms",)),
]


def _lower(text: str) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _words(lower: Column) -> Column:
    """Words of a text in lower case: ASCII letters and digits, and all characters beyond ASCII."""
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def rarity(docs: DataFrame, notices: Sequence[Notice] = tuple(NOTICES)) -> dict[str, float]:
    """The inverse document frequency, over all documents, of each word in the notices that occurs at all.

    The result is as large as the vocabulary of the notices.
    """
    vocabulary = sorted({w for n in notices for w in n.words})
    present = F.array_distinct(F.filter(_words(_lower("text")), lambda w: w.isin(vocabulary)))
    counted = docs.select(F.explode(F.array_append(present, F.lit(""))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}
    n_docs = counts.pop("", 0)
    return {w: math.log((n_docs + 1) / n) for w, n in counts.items()}


def _looked_up(notice: Notice, idf: dict[str, float]) -> list[str]:
    """The notice's rarest words, of which one must stand in place; empty if the notice can't be in any document."""
    weight = {w: idf.get(w, _unseen(idf)) for w in notice.words}
    missing = (0.0 if notice.base else 1 - SHARE + 1e-9) * sum(weight[w] for w in notice.words)
    chosen: list[str] = []
    for word in sorted(weight, key=lambda w: (w in idf, -weight[w], w)):
        missing -= weight[word] * notice.words.count(word)
        chosen.append(word)
        if missing < 0:
            break
    return [w for w in chosen if w in idf]


def _unseen(idf: dict[str, float]) -> float:
    """The weight of words that no document holds."""
    return max(idf.values(), default=1.0) + 1.0


def _alignments(words: Column, held: Column, notice: Notice, idf: dict[str, float]) -> Column:
    """start, complete and share of the notice's weight in place, for each place that a looked-up word tells.

    held: place and word of the file's words that the index lists.
    """
    weights = [idf.get(w, _unseen(idf)) for w in notice.words]
    total = sum(weights)

    def aligned(start: Column) -> Column:
        in_place = [F.coalesce(F.get(words, start + i) == w, F.lit(False)) for i, w in enumerate(notice.words)]
        complete = reduce(Column.__and__, in_place)
        weight = reduce(Column.__add__, [F.when(there, w).otherwise(0.0) for there, w in zip(in_place, weights)])
        return F.struct(start.alias("start"), complete.alias("complete"), F.when(complete, 1.0).otherwise(weight / total).alias("share"))

    def begins(word: str) -> Column:
        positions = [i for i, w in enumerate(notice.words) if w == word]
        places = F.filter(held, lambda h: h["word"] == word)
        return F.flatten(F.transform(places, lambda h: F.array(*[h["place"] - i for i in positions])))

    starts = [begins(word) for word in _looked_up(notice, idf)]
    return F.transform(F.array_distinct(F.concat(F.array().cast("array<int>"), *starts)), aligned)


def _places(found: Column, label: str) -> Column:
    complete = F.filter(found, lambda a: a["complete"])
    return F.transform(complete, lambda a: F.struct(F.lit(label).alias("label"), a["start"].cast("bigint").alias("start")))


def _verified(words: Column, notice: Notice, found: Column) -> Column:
    """Whether enough of the notice stands in one place, with its key phrases complete there."""
    def here(a: Column) -> Column:
        text = F.concat(F.lit(" "), F.array_join(F.slice(words, F.greatest(a["start"], F.lit(0)) + 1, len(notice.words)), " "), F.lit(" "))
        return reduce(Column.__and__, [F.contains(text, F.lit(f" {p} ")) for p in notice.key_phrases], a["share"] >= SHARE)
    return F.exists(found, here)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = tuple(NOTICES)) -> DataFrame:
    """doc_id, n_words, places, notices_found and score for each row of docs: doc_id, text.

    `places` lists label and start (a word number from 0) of every phrase that names a licence, `notices_found` the labels
    of the other notices found. `score` is the largest share of any notice in place where one was looked for, 1 for a complete one. A NULL or empty text has
    no words, no places and the score 0. Other columns are ignored, and repeated rows each give their own row.
    """
    idf = rarity(docs, notices)
    listed = sorted({w for n in notices for w in _looked_up(n, idf)})

    def scan(words: Column) -> Column:
        at = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(listed), i)))
        held = F.transform(at, lambda i: F.struct(i.alias("place"), F.get(words, i).alias("word")))
        return with_value(held, lambda h: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.when(F.size(h) > 0, words).alias("words"),
            F.when(F.size(h) > 0, F.array(*[_alignments(words, h, n, idf) for n in notices])).alias("found")))

    rows = docs.select("doc_id", with_value(_words(_lower("text")), scan).alias("scan")).select("doc_id", "scan.*")
    named = [_places(F.get("found", F.lit(i)), n.label) for i, n in enumerate(notices) if n.base]
    others = [F.when(_verified(F.col("words"), n, F.get("found", F.lit(i))), n.label) for i, n in enumerate(notices) if not n.base]
    none = F.array().cast("array<struct<label: string, start: bigint>>")
    return rows.select(
        "doc_id", "n_words",
        F.coalesce(F.concat(none, *named), none).alias("places"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(F.lit(None).cast("string"), *others)))).alias("notices_found"),
        F.coalesce(F.array_max(F.transform(F.flatten("found"), lambda a: a["share"])), F.lit(0.0)).alias("score"))

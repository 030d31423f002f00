"""Find licence notices in texts through a positional index of their rarest words.

Every notice has a key phrase that must be there word by word.  The words of all
phrases are counted over the documents, and the index gives each phrase's two
rarest words a posting: the notice, and the word's place in the phrase.  In a
text, each indexed word looks up its postings, which tell where a phrase would
begin.  Where both words of a phrase name the same place, the phrase is compared,
and then the rest of the notice.  Licences that share a phrase are told apart by
the words after it.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words, once A-Z are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: More than the words of any text: an array has fewer entries.
PLACES = 1 << 31


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    text: str
    #: Pattern that the words after the phrase, joined by spaces, must begin with.
    then: str = ""


NC, SA, ND = "non ?commercial", "share ?alike", "no ?deriv"
VERSION = "(v |version |v)?"

# Common licence notices: label, key phrase, the sentence it stands in, and what must follow the phrase.
NOTICES = (
    Notice("mit", "under the mit license", "licensed under the mit license"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Notice("cc-by-nc-sa", "cc by nc sa", "licensed under cc by nc sa 4 0"),
    Notice("cc-by-nc-nd", "cc by nc nd", "licensed under cc by nc nd 4 0"),
    Notice("cc-by", "cc by", "licensed under cc by 4 0", r"([1-4] \d|licen[cs]e)\b"),
    Notice("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license", f"(?!{NC}|{SA}|{ND})"),
    Notice("cc-by-nc", "creative commons attribution", "licensed under a creative commons attribution noncommercial 4 0 international license", f"{NC}(?! ({SA}|{ND}))"),
    Notice("cc-by-sa", "creative commons attribution", "licensed under a creative commons attribution sharealike 4 0 international license", SA),
    Notice("cc-by-nd", "creative commons attribution", "licensed under a creative commons attribution noderivatives 4 0 international license", ND),
    Notice("cc-by-nc-sa", "creative commons attribution", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license", f"{NC} {SA}"),
    Notice("cc-by-nc-nd", "creative commons attribution", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", f"{NC} {ND}"),
    Notice("cc0", "cc0", "cc0 1 0 universal"),
    Notice("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl", "terms of the gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("gpl-2", "gnu general public license", "this work is licensed under the gnu general public license version 2", rf"{VERSION}2\b"),
    Notice("lgpl", "gnu lesser general public license", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "gnu affero general public license", "redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0", rf"{VERSION}2\b"),
    Notice("mpl-1", "mozilla public license", "subject to the mozilla public license version 1 1", rf"{VERSION}1\b"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license", rf"(?!{VERSION}[12]\b)"),
    Notice("isc", "for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "provided that"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def split_words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, A-Z lower-cased; the last may be empty."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.when(F.get(words, F.lit(0)) == "", F.slice(words, 2, 2**31 - 1)).otherwise(words)


def document_frequencies(documents: DataFrame, text_column: str = "text", notices: tuple[Notice, ...] = NOTICES) -> tuple[int, dict[str, int]]:
    """The number of documents, and how many hold each word of the notices' phrases."""
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    known = F.array_intersect(split_words(F.col(text_column).cast("string")), F.array(*map(F.lit, vocabulary)))
    rows = documents.select(F.explode(F.array_append(known, F.lit(""))).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in rows}
    return counts.pop("", 0), counts


def build_postings(notices: tuple[Notice, ...], total: int, counts: dict[str, int]) -> tuple[dict[str, list[tuple[int, int]]], dict[str, list[tuple[int, int]]]]:
    """Postings (notice, place in its phrase) of each phrase's rarest word, and of its second rarest.

    A phrase of one word has it in both.
    """
    rarest, second = defaultdict(list), defaultdict(list)
    for number, notice in enumerate(notices):
        places = {w: k for k, w in reversed([*enumerate(notice.phrase.split())])}
        ranked = sorted(places, key=lambda w: (-math.log((total + 1) / (counts.get(w, 0) + 1)), places[w]))
        for postings, word in ((rarest, ranked[0]), (second, ranked[:2][-1])):
            postings[word].append((number, places[word]))
    return dict(rarest), dict(second)


def find_notices(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices of each text, as one row per input row: the id, ``n_words`` and ``places``.

    A place has the ``label`` and ``phrase`` of its notice, the number ``word``
    of the phrase's first word (from 0) and ``score``, the share of the whole
    notice that stands around it.  Places come in order of the notices, then of
    words.  NULL and empty texts have no words and no places.  Each of several
    rows with one id is scanned by itself; other columns are ignored.

    The documents are read once to count words when this is called, and again
    for the result.  The counts decide which words are looked up, never what is found.
    """
    postings = build_postings(notices, *document_frequencies(documents, text_column, notices))
    indexed = sorted({*postings[0], *postings[1]})
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    words = texts.select("id", split_words(F.col("text")).alias("words"))
    last = F.get("words", F.size("words") - 1)
    numbered = F.transform("words", lambda w, k: F.struct(w.alias("word"), k.cast("long").alias("at")))
    hits = F.when(F.arrays_overlap("words", F.array(*map(F.lit, indexed))), F.filter(numbered, lambda h: h.word.isin(*indexed)))
    found = words.select("id", "words", (F.size("words") - F.when(last == "", 1).otherwise(0)).cast("long").alias("n_words"), hits.alias("hits"))

    def begins(postings: dict[str, list[tuple[int, int]]]) -> Column:
        """Where phrases would begin by these postings, as notice * PLACES + place."""
        of_word = _constant(postings, "map<string,array<array<bigint>>>")
        own = F.filter("hits", lambda h: h.word.isin(*postings))
        return F.flatten(F.transform(own, lambda h: F.transform(
            F.filter(of_word[h.word], lambda p: p[1] <= h["at"]), lambda p: p[0] * PLACES + h["at"] - p[1])))

    of_notice = _constant([_described(n) for n in notices], "array<struct<label:string,phrase:string,words:array<string>,text:array<string>,ahead:int,then:string>>")
    candidates = F.transform(F.array_sort(F.array_intersect(begins(postings[0]), begins(postings[1]))), lambda c: F.struct(
        F.get(of_notice, F.floor(c / PLACES).cast("int")).alias("notice"), (c % PLACES).cast("int").alias("start")))

    def stands(c: Column) -> Column:
        size = F.size(c.notice.words)
        following = F.array_join(F.slice("words", c.start + size + 1, F.lit(4)), " ")
        return (F.slice("words", c.start + 1, size) == c.notice.words) & F.rlike(following, c.notice.then)

    def score(c: Column) -> Column:
        same = F.filter(c.notice.text, lambda w, k: F.get("words", c.start + k - c.notice.ahead) == w)
        return F.size(same) / F.size(c.notice.text)

    places = F.transform(F.filter(candidates, stands), lambda c: F.struct(
        c.notice.label.alias("label"), c.notice.phrase.alias("phrase"), c.start.cast("long").alias("word"), score(c).alias("score")))
    none = F.array().cast("array<struct<label:string,phrase:string,word:bigint,score:double>>")
    return found.select(F.col("id").alias(id_column), "n_words", F.coalesce(places, none).alias("places"))


def _described(notice: Notice) -> dict:
    phrase, text = notice.phrase.split(), notice.text.split()
    ahead = next(k for k in range(len(text)) if text[k : k + len(phrase)] == phrase)
    return {"label": notice.label, "phrase": notice.phrase, "words": phrase, "text": text, "ahead": ahead, "then": f"^({notice.then})"}


def _constant(value: list | dict, schema: str) -> Column:
    """A nested constant; Spark reads it once, while it plans."""
    return F.from_json(F.lit(json.dumps(value)), schema)

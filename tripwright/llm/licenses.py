"""License notices in texts, also misspelt ones: exact seeds, then bounded-error matching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.words import PUNCTUATION, buffer_of, spaced_words, text_parts, word_spans

#: A notice may differ by one inserted, missing or changed byte in so many.
BYTES_PER_ERROR = 12
#: Words this short, and all with digits, tell licenses apart: they must stand unchanged.
SHORT_WORD = 3

#: Words of a notice and the license it names.
REQUESTED_NOTICES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
FURTHER_NOTICES = [
    ("all rights reserved", "all-rights-reserved"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("gnu affero general public license", "agpl"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license version 2", "mpl-2"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
]

FOUND_SCHEMA = ("id long, n_words long, notices array<struct<phrase: string, label: string, "
                "first_word: long, end_word: long, errors: int, text: string>>")
FOUND_TYPE = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                                 ("end_word", pa.int64()), ("errors", pa.int32()), ("text", pa.string())]))


class Notice(NamedTuple):
    """A phrase with its seeds: one of them stands unchanged in every match."""

    phrase: str
    label: str
    errors: int
    seeds: list[tuple[int, bytes]]
    pattern: regex.Pattern
    fixed: frozenset[bytes]


def prepared(phrase: str, label: str) -> Notice:
    """Split a notice into one part more than it may have errors (pigeonhole principle)."""
    whole, errors = f" {phrase} ".encode(), len(phrase) // BYTES_PER_ERROR
    cuts = [k * len(whole) // (errors + 1) for k in range(errors + 2)]
    words = phrase.encode().split()
    return Notice(phrase, label, errors, [(a, whole[a:b]) for a, b in zip(cuts, cuts[1:])],
                  regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(phrase.encode()), errors)),
                  frozenset(w for w in words if len(w) <= SHORT_WORD or not w.isalpha()))


class Words:
    """The lower-cased words of a batch of texts, each behind one space, as one string."""

    def __init__(self, texts: pa.Array):
        buf, bounds = buffer_of(texts)
        spans = [x[:2] for x in word_spans(buf, bounds, PUNCTUATION)] or [np.zeros((2, 0), np.int64)]
        starts, ends = (np.concatenate([x[k] for x in spans]) for k in (0, 1))
        self.rows = np.searchsorted(starts, bounds)
        data, self.ends = spaced_words(buf, starts, ends)
        self.starts = self.ends - (ends - starts)
        self.data = data.tobytes() + b" "

    def word_at(self, place):
        """The word that ``place``, or the space there, belongs to."""
        return np.searchsorted(self.starts - 1, place, "right") - 1

    def find(self, notice: Notice) -> Iterator[tuple[int, int, int]]:
        """First word, the word behind the last one and errors of each match, once per first word."""
        hits, offsets = [], []
        for offset, seed in notice.seeds:
            at = self.data.find(seed)
            while at >= 0:
                hits.append(at)
                offsets.append(offset)
                at = self.data.find(seed, at + 1)
        if not hits:
            return
        begins, first, seeds = np.unique(np.array(hits) - offsets, return_index=True, return_counts=True)
        size, found = len(notice.phrase) + 2, set()
        exact = seeds == len(notice.seeds)  # all parts in place are the whole notice
        for k in np.flatnonzero(exact).tolist():
            word, last = self.word_at(begins[k]), self.word_at(begins[k] + size - 2)
            if np.searchsorted(self.rows, word, "right") == np.searchsorted(self.rows, last, "right"):
                found.add(word)
                yield word, last + 1, 0
        for k in np.flatnonzero(~exact).tolist():
            row = np.searchsorted(self.rows, self.word_at(hits[first[k]]), "right")
            left, right = self.starts[self.rows[row - 1]] - 1, self.ends[self.rows[row] - 1] + 1
            start = max(left, begins[k] - notice.errors)
            match = notice.pattern.search(self.data, start, min(right, begins[k] + size + notice.errors))
            if match and notice.fixed <= set(match[0].split()):
                word = self.word_at(match.start())
                if word not in found:
                    found.add(word)
                    yield word, self.word_at(match.end() - 1) + 1, sum(match.fuzzy_counts)


def _finder(notices: Sequence[tuple[str, str]]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [prepared(*notice) for notice in notices]
        for batch in text_parts(batches):
            words = Words(batch.column("text"))
            found = [[] for _ in range(batch.num_rows)]
            for notice in known:
                for first, end, errors in words.find(notice):
                    row = int(np.searchsorted(words.rows, first, "right")) - 1
                    text = words.data[words.starts[first]:words.ends[end - 1]].decode()
                    base = int(words.rows[row])
                    found[row].append((notice.phrase, notice.label, int(first) - base, int(end) - base, errors, text))
            names = FOUND_TYPE.value_type.names
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.rows)),
                 pa.array([[dict(zip(names, x)) for x in sorted(own, key=lambda x: x[2:])] for own in found], FOUND_TYPE)],
                names=["id", "n_words", "notices"])
    return find


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Find ``notices``, pairs of phrase and label, in every text.

    Phrases are lower-case words with single spaces. Texts are compared by their words
    alone, so case, punctuation and line breaks do not matter. Returns ``id_col``,
    ``n_words`` and ``notices``: phrase, label, first word and the word behind the last one
    (counted from 0), errors and the words found, in text order.

    A phrase may differ by one byte in ``BYTES_PER_ERROR``. Cut into one part more than
    that, it leaves a part unchanged; only around such parts is the phrase matched with
    errors. Unchanged phrases are all reported, overlapping ones too.

    Null and empty texts have no words. Rows with a null or repeated id stay rows.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_finder(list(notices)), FOUND_SCHEMA).withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the requested notices and the labels of all notices in each document."""
    requested = [phrase for phrase, _ in REQUESTED_NOTICES]
    found = find_notices(spark.read.parquet(f"{folder}/documents.parquet"), REQUESTED_NOTICES + FURTHER_NOTICES)
    plain = F.filter("notices", lambda x: x.phrase.isin(requested) & (x.errors == 0))
    starts = F.transform("plain", lambda x: x.first_word)
    closeness = F.transform("notices", lambda x: 1 - x.errors / F.octet_length(x.phrase))

    def labels(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda x: x.label))), ",")

    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("plain").alias("base_labels"),
        labels("notices").alias("labels"), F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))

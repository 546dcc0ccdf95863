"""License notices against a search word by word, and misspelt ones. All texts are made up for the test."""

import random
import re

from tests.llm.samples import UPPER_TO_LOWER, text
from tripwright.llm.licenses import FURTHER_NOTICES, REQUESTED_NOTICES, document_licenses, find_notices

NOTICES = REQUESTED_NOTICES + FURTHER_NOTICES


def _words(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(UPPER_TO_LOWER))


def _places(value, notices):
    found = _words(value)
    return sorted((k, label) for phrase, label in notices for own in [phrase.split()]
                  for k in range(len(found)) if found[k:k + len(own)] == own)


def _rows(df):
    return {r[0]: r for r in df.collect()}


def test_unchanged_notices_equal_a_search_word_by_word(spark):
    draw = random.Random(3)
    pool = ["Under the MIT License", "under-the\nmit;license", "APACHE license, Version 2.0", "CC BY-NC 4.0", "cc by nc",
            "under the", "mit", "license", "version 2", "All rights reserved", "é", "a b a", "x" * 3000]
    rows = [(i, " ".join(draw.choice(pool) for _ in range(i % 40))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, "under the"), (153, "mit license"), (154, text(1, 80_000) + ". CC-BY-NC!")]
    notices = [*NOTICES, ("a b a", "letters"), ("b a a b", "more letters")]
    got = _rows(find_notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), notices))
    for i, value in rows:
        assert got[i].n_words == len(_words(value))
        assert sorted((x.first_word, x.label) for x in got[i].notices if not x.errors) == _places(value, notices)


def test_misspelt_notices(spark):
    cases = ["Licensed under teh... under the MIT licence!", "the Apache Licence, Version 2.0", "Apache License, version 1.0",
             "under the BSD license", "GNU General Publik Licens, version 3", "GNU Lesser General Public License",
             "CC BY-ND", "Redistributions and use in source and binary form, with or without modification", "under the", "mit license"]
    got = _rows(find_notices(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").coalesce(1), NOTICES))
    assert [sorted({x.label for x in got[i].notices}) for i in range(len(cases))] == [
        ["mit"], ["apache-2"], [], [], ["gpl-3"], ["lgpl"], [], ["bsd"], [], []]
    found = got[1].notices[0]
    assert (found.first_word, found.end_word, found.errors, found.text) == (1, 5, 1, "apache licence version 2")


def test_odd_rows_and_documents(spark, small):
    schema = "doc_id long, text string, notices string, phrase int"
    assert find_notices(spark.createDataFrame([], schema), NOTICES).count() == 0
    rows = [(None, "cc by nc", "a", 1), (1, "cc by nc", "a", 1), (1, "cc by nc", "a", 1), (2, None, None, None)]
    assert sorted(len(r.notices) for r in find_notices(spark.createDataFrame(rows, schema), NOTICES).collect()) == [0, 1, 1, 1]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in document_licenses(spark, small).collect():
        places = _places(texts[r.doc_id], REQUESTED_NOTICES)
        starts = [k for k, _ in places] or [None]
        assert (r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == (r.labels != "")

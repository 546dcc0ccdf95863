"""Packed pieces against the tokenizer's own ids, and the number of sequences against a bound."""

import os
import random
import zlib
from bisect import bisect_left, insort

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import text
from tripwright.llm.packing import pack_documents, packed_documents, plan_sequences


def test_pieces_hold_all_ids_once_without_gaps(spark):
    texts = [text(i, 10 + 37 * i) for i in range(40)] + [None, "", " ", "  two  spaces \n\n end ", "<|endoftext|> é 東京 🎉",
                                                         "a\tb", text(99, 9000), "x" * 20_000, "same", "same"]
    rows = list(enumerate(texts))
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, held = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, value in rows:
        ids = np.array([*tokenizer.encode(value or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[key], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 2048)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert [x for r in own for x in r.ids] == ids.tolist() and all(len(r.ids) == r.length for r in own)
    for own in held.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(held) <= -(-sum(r.length for r in got) // 2048) + 1


def test_checksums_are_those_of_the_ids(spark, tmp_path):
    docs = spark.createDataFrame([(i, text(i, 900 * i)) for i in range(6)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pack_documents(docs).collect()}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in packed_documents(spark, str(tmp_path)).collect()} == want


def _best_fit(counts):
    """Sequences that best fit needs for the pieces one by one, the longest first."""
    rooms = []
    for length in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 2048) - length)
    return len(rooms)


def test_plan_places_every_length_in_few_sequences():
    draw = random.Random(3)
    for most in (200, 700, 2048):
        counts = {n: draw.randrange(1, 50) for n in draw.sample(range(1, most + 1), 150)}
        placed, sequences = dict.fromkeys(counts, 0), 0
        for n, lengths in plan_sequences(counts):
            assert sum(lengths) <= 2048
            sequences += n
            for length in lengths:
                placed[length] += n
        assert placed == counts
        assert sequences <= 1.005 * _best_fit(counts)  # what rounding to groups may cost


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", 1), (1, None, 1), (1, None, 1)], "doc_id long, text string, length int")
    assert [r.length for r in pack_documents(docs).orderBy("length").collect()] == [1, 1, 2]
    assert pack_documents(docs.limit(0)).count() == 0


def test_a_million_spaces_are_encoded(spark):
    value = "a" + " " * 1_000_000 + "b"
    got = pack_documents(spark.createDataFrame([(1, value)], "doc_id long, text string")).orderBy("piece").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [x for r in got for x in r.ids] == [*tokenizer.encode(value, add_special_tokens=False).ids, 0]

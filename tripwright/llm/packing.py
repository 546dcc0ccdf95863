"""Documents packed into token sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwright.llm.storage import written
from tripwright.llm.tokens import Encoder
from tripwright.llm.words import text_parts

CAPACITY = 2048
#: Lengths above this part of the capacity are packed by configurations.
LARGE_PART = 8
GROUPS = 400
PIECE_SCHEMA = "id long, piece int, start long, length long, ids array<int>, nth long"


def _cutter(folder: str, capacity: int, end_id: int):
    """Token pieces of each text; a text longer than a sequence starts with its remainder.

    ``nth`` numbers the pieces of equal length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(folder), np.uint32(end_id).tobytes()
        seen = [0] * (capacity + 1)
        for batch in text_parts(batches):
            rows, ids = [], []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids += [encoder.ids(text.as_py() or "").tobytes(), end]
                n = len(ids[-2]) // 4 + 1
                start, stop = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((key, piece, start, stop - start, seen[stop - start]))
                    seen[stop - start] += 1
                    start, stop = stop, stop + capacity
            key, piece, start, length, nth = (pa.array(x, kind) for x, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))
            bounds = np.concatenate([[0], np.cumsum(length.to_numpy())]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([key, piece, start, length, tokens, nth],
                                             names=["id", "piece", "start", "length", "ids", "nth"])
    return cut


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Groups, with the largest one left, whose sizes fill a sequence best.

    Bit k of a sum set says that some choice of the sizes seen so far adds up to k.
    """
    first = next(g for g, n in enumerate(left) if n)
    room, sums, steps = capacity - sizes[first], 1, []
    inside = (1 << (room + 1)) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            wider = (sums | sums << sizes[g]) & inside
            if wider == sums:
                break
            steps.append((g, sums))
            sums = wider
    chosen, at = [first], sums.bit_length() - 1
    for g, before in reversed(steps):
        if not before >> at & 1:
            chosen.append(g)
            at -= sizes[g]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS
                   ) -> list[tuple[int, list[int]]]:
    """Pack ``counts[length]`` pieces; returns how many sequences hold which lengths.

    Linear grouping: the large lengths, in order, form groups of equal cardinality and
    are rounded up to their group's largest. Configurations of these few sizes are
    chosen, the fullest first, each as often as its groups allow. Then the actual
    lengths take the places of the rounded ones, and the small pieces go, largest
    first, to the sequence with the least room that holds them. Time and memory depend
    on the capacity, not on the number of pieces.
    """
    large = sorted((n for n in counts if n > capacity // LARGE_PART and counts[n]), reverse=True)
    share = -(-sum(counts[n] for n in large) // groups) or 1
    members: list[list[list[int]]] = []
    room = 0
    for length in large:
        n = counts[length]
        while n:
            if not room:
                members.append([])
                room = share
            take = min(n, room)
            members[-1].append([length, take])
            n, room = n - take, room - take
    sizes, left = [m[0][0] for m in members], [sum(x[1] for x in m) for m in members]

    runs: list[tuple[int, list[int]]] = []
    while any(left):
        chosen = _fullest(sizes, left, capacity)
        times = min(left[g] // chosen.count(g) for g in set(chosen))
        slots = []
        for g in chosen:
            left[g] -= times
            need, taken = times, []
            while need:
                length, n = members[g][0]
                take = min(n, need)
                taken += [(length, take)]
                need -= take
                if take == n:
                    members[g].pop(0)
                else:
                    members[g][0][1] -= take
            slots.append(taken)
        while slots[0]:
            step = min(s[0][1] for s in slots)
            runs.append((step, [s[0][0] for s in slots]))
            slots = [s[1:] if s[0][1] == step else [(s[0][0], s[0][1] - step), *s[1:]] for s in slots]

    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for n, held in runs:
        by_room[capacity - sum(held)].append((n, held))
    rooms = sorted(by_room)
    for length in sorted((n for n in counts if n <= capacity // LARGE_PART), reverse=True):
        n = counts[length]
        while n:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                by_room[capacity].append((-(-n // (capacity // length)), []))
                rooms.append(capacity)
            room = rooms[k]
            have, held = by_room[room].pop()
            take = min(n, have)
            n -= take
            if have > take:
                by_room[room].append((have - take, held))
            if not by_room[room]:
                rooms.pop(k)
            rest = room - length
            by_room[rest].append((take, [*held, length]))
            at = bisect_left(rooms, rest)
            if at == len(rooms) or rooms[at] != rest:
                rooms.insert(at, rest)
    return [run for own in by_room.values() for run in own]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Place the tokens of all documents in as few sequences of ``capacity`` as possible.

    A document is its text's ids and then ``end_id``. Only documents longer than a
    sequence are cut. Returns a row per piece: ``id_col``, ``piece``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (its tokens), ``sequence_id`` and
    ``offset`` (the sequence's ids before it).

    The driver sees only how many pieces have each length, at most ``capacity``
    numbers, and plans which lengths share a sequence. Pieces of a length are numbered
    while they are cut, and the number tells a piece its place, so no tokens are sorted
    or exchanged for it. Null and empty texts are just
    ``end_id``. Rows with a null id or a repeated one are documents of their own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = written(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_cutter(folder, capacity, end_id), PIECE_SCHEMA)
        .withColumn("part", F.spark_partition_id()), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}

    places, numbered, sequence = [], defaultdict(int), 0
    for n, held in plan_sequences(counts, capacity):
        offset = 0
        for length in held:
            places.append((length, numbered[length], numbered[length] + n, sequence, offset))
            numbered[length] += n
            offset += length
        sequence += n
    places = docs.sparkSession.createDataFrame(
        places, "length long, first long, behind long, sequence long, offset long")

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(pieces.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")), "starts")
    ranked = (pieces.join(starts, ["length", "part"])
              .withColumn("rank", F.col("base") + F.col("nth")).alias("p"))
    # The plan's size is bounded by the capacity: every length has few places.
    return (ranked.join(F.broadcast(places).alias("s"), F.expr(
        "p.length = s.length and p.rank >= s.first and p.rank < s.behind"))
        .select(F.col("id").alias(id_col), "piece", "start", "p.length", "ids",
                (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the tokens of each piece by the CRC-32 of their little-endian bytes."""
    for batch in batches:
        ids = batch.column("ids")
        data, bounds = memoryview(ids.values.to_numpy(False)).cast("B"), ids.offsets.to_numpy()
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        at = batch.schema.get_field_index("ids")
        yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens and return a checksum of each piece."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.mapInArrow(_with_checksums, "doc_id long, piece int, start long, length long, "
                                              "ids_crc32 long, sequence_id long, offset long")

"""Packing document pieces into as few training sequences as possible.

Lengths are whole numbers up to the sequence capacity, so the plan is made on
counts for each length, whose number does not grow with the corpus, and Spark
then puts the actual pieces into it:

1. Long pieces, sorted by length, form groups of about equal size; each group
   counts as if all its pieces had its greatest length.
2. Patterns, each a few groups whose rounded lengths fill a sequence, are
   chosen until all long pieces are used up.
3. The actual pieces take the places of the patterns, which leaves room.
4. Short pieces, longest first, go where they leave the least room.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.numbering import number_rows
from ledgerframe.sources.scratch import stage

GROUPS = 1024
SHORT = 1 / 4


def length_groups(counts: dict[int, int], groups: int) -> dict[int, int]:
    """Each length's rounded length, from at most ``groups`` values with about equal numbers of pieces."""
    total, rounded, taken, top = sum(counts.values()), {}, 0, 0
    for length in sorted(counts, reverse=True):
        if taken * groups >= total or not top:
            top, taken = length, 0
        rounded[length] = top
        taken += counts[length]
    return rounded


def _fullest(room: int, left: Counter) -> list[int]:
    """Sizes, as often as they are left, whose sum comes nearest to ``room`` without exceeding it.

    Bit n of ``sums`` says that the sum n can be reached; each step keeps the
    sums that its size made possible, from which the sizes are read back.
    """
    sums, steps, fits = 1, [], (1 << room + 1) - 1
    for size in sorted((s for s in left if s <= room), reverse=True):
        for _ in range(min(left[size], room // size)):
            new = sums << size & fits & ~sums
            if not new:
                break
            steps.append((size, new))
            sums |= new
    total, chosen = sums.bit_length() - 1, []
    for size, new in reversed(steps):
        if new >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def patterns(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Fillings of a sequence and how often each is used, until all pieces of the given sizes are placed.

    Each filling starts with the largest size left, is made as full as the
    others allow, and is used as long as all its sizes last.
    """
    left, found = Counter(counts), []
    while left := +left:
        first = max(left)
        filling = Counter([first, *_fullest(capacity - first, left - Counter([first]))])
        times = min(left[size] // n for size, n in filling.items())
        found.append((filling, times))
        left.subtract({size: n * times for size, n in filling.items()})
    return found


def best_fit(counts: dict[int, int], rooms: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where short pieces go: (length, first piece, pieces, room, first sequence with that room).

    ``rooms`` counts the sequences by the room left in them. Pieces of one
    length are placed together, longest first, in the sequences with the least
    sufficient room; new sequences appear with room -1.
    """
    free: dict[int, list[tuple[int, int, int]]] = {room: [(room, 0, n)] for room, n in rooms.items() if room}
    order, placed, opened = sorted(free), [], 0

    def put(room: int, run: tuple[int, int, int]) -> None:
        if room and room not in free:
            order.insert(bisect_left(order, room), room)
        if room:
            free.setdefault(room, []).append(run)

    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            at = bisect_left(order, length)
            if at == len(order):
                new = -(-(counts[length] - done) // (capacity // length))
                put(capacity, (-1, opened, new))
                opened += new
                continue
            room = order[at]
            origin, first, n = free[room].pop()
            if not free[room]:
                del free[room], order[at]
            used = min(n, counts[length] - done)
            placed.append((length, done, used, origin, first))
            if used < n:
                put(room, (origin, first + used, n - used))
            put(room - length, (origin, first, used))
            done += used
    return placed


def _counts(df: DataFrame, column: str) -> dict[int, int]:
    return {row[0]: row[1] for row in df.groupBy(column).count().collect()}


def pack(pieces: DataFrame, capacity: int, groups: int = GROUPS) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to
    ``capacity``; further columns stay and are joined on at the end, so that
    tokens are moved once at most. Repeated rows are packed each on its own. Offsets are gapless from 0; sequence ids are unique, with gaps.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    whole = stage(pieces.select(*columns, F.monotonically_increasing_id().alias("_row")))
    pieces = whole.select("_row", "doc_id", "piece", "length")
    counts = _counts(pieces, "length")
    long = {length: n for length, n in counts.items() if length > capacity * SHORT}
    rounded = length_groups(long, groups)
    sizes = spark.createDataFrame([(length, rounded.get(length, -length)) for length in counts], "length long, _size long")
    numbered = stage(number_rows(pieces.join(F.broadcast(sizes), "length"), "_size", ["doc_id", "piece"], "_rank"))

    grouped: Counter = Counter()
    for length, n in long.items():
        grouped[rounded[length]] += n
    places, used, sequences = [], Counter(), 0
    for filling, times in patterns(grouped, capacity):
        for size, n in filling.items():
            for _ in range(n):
                places.append((size, used[size], used[size] + times, sequences))
                used[size] += times
        sequences += times
    runs = spark.createDataFrame(places, "_size long, _from long, _to long, _first long")
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    long_placed = stage(
        numbered.join(F.broadcast(runs), "_size").filter(inside)
        .withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from")).drop("_from", "_to", "_first", "_size", "_rank"))

    rooms = long_placed.groupBy("sequence_id").agg((F.lit(capacity) - F.sum("length")).alias("_room")).filter("_room > 0")
    rooms = stage(number_rows(rooms, "_room", ["sequence_id"], "_room_rank"))
    short = {length: n for length, n in counts.items() if length not in long}
    fits = spark.createDataFrame(best_fit(short, _counts(rooms, "_room"), capacity),
                                 "length long, _from long, _n long, _room long, _first long")
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_from") + F.col("_n"))
    short_placed = (
        numbered.filter("_size < 0").join(F.broadcast(fits), "length").filter(inside)
        .withColumn("_room_rank", F.col("_first") + F.col("_rank") - F.col("_from")).drop("_size", "_rank", "_from", "_n", "_first")
        .join(rooms, ["_room", "_room_rank"], "left")
        .withColumn("sequence_id", F.coalesce("sequence_id", F.lit(sequences) + F.col("_room_rank"))).drop("_room", "_room_rank")
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = long_placed.unionByName(short_placed).select("_row", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return whole.join(placed, "_row").select(*columns, "sequence_id", "offset")

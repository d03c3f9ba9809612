"""Best-fit packing of token pieces into sequences of fixed capacity by bin completion.

Sequences depend on lengths only, and there are at most ``capacity`` different
lengths.  So the search runs on the table of counts per length, which has the
same bounded size for any corpus, and plans whole groups of equal sequences.
Spark counts the lengths, ranks the pieces within each length and gives every
piece its planned place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munitab.llm.batches import text_slices
from munitab.llm.tokens import ENCODED_CHARS, ID_BYTES, WordEncoder, tokenizer_file
from munitab.operators.ranking import global_row_number
from munitab.session import fresh_path

PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's ids with ``end_id``, cut to fit.

    Only documents longer than ``capacity`` are cut: into pieces of exactly
    ``capacity`` ids, except that the first may be shorter.  ``ids`` holds
    little-endian uint32 values.  Null and empty texts are one piece of the end
    id alone.  ``tokenizer`` is the path of a byte-level BPE file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, keeps_space=True)
        for doc_ids, texts in text_slices(batches, chars=ENCODED_CHARS):
            rows: list[tuple] = []
            for doc, raw in zip(doc_ids, encoder.encode(texts)):
                raw += end
                n = len(raw) // ID_BYTES
                stop = (n - 1) % capacity + 1
                start = piece = 0
                while start < n:
                    rows.append((doc, piece, start, stop - start,
                                 raw[start * ID_BYTES:stop * ID_BYTES]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_COLUMNS)


def _holds(large: tuple[int, ...], small: tuple[int, ...]) -> bool:
    """Whether the items of ``small`` fit into the items of ``large`` taken as boxes."""
    rooms = sorted(large)
    for item in sorted(small, reverse=True):
        place = next((i for i, room in enumerate(rooms) if room >= item), None)
        if place is None:
            return False
        rooms[place] -= item
        rooms.sort()
    return True


def _ways(sizes: list[int], counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """All ways to fill ``room`` with available items, least waste first.

    Among equally full ones, those with different largest items take turns.
    """
    sizes = [s for s in sizes if counts[s] and s <= room]
    # reach[i] has bit t set when items of the first i lengths can add up to t.
    reach, inside = [1], (1 << room + 1) - 1
    for size in sizes:
        sums, left, some = reach[-1], min(counts[size], room // size), 1
        while left:
            some = min(some, left)
            sums |= sums << some * size & inside
            left, some = left - some, 2 * some
        reach.append(sums)

    def start(total: int, at: int) -> Iterator[tuple[int, ...]]:
        size = sizes[at]
        for n in range(min(counts[size], total // size), 0, -1):
            if reach[at] >> total - n * size & 1:
                for rest in below(total - n * size, at):
                    yield (size,) * n + rest

    def below(total: int, top: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        else:
            for at in reversed(range(top)):
                yield from start(total, at)

    for total in range(room, 0, -1):
        if reach[-1] >> total & 1:
            turns = [start(total, at) for at in reversed(range(len(sizes)))]
            while turns:
                going = []
                for turn in turns:
                    if (way := next(turn, None)) is not None:
                        yield way
                        going.append(turn)
                turns = going
    yield ()


def fillings(sizes: list[int], counts: dict[int, int], room: int, most: int = 24
             ) -> list[tuple[int, ...]]:
    """The ``most`` fullest ways to fill ``room`` with available items, least waste first.

    ``sizes`` is ascending.  None is dominated: one whose items all fit into
    another's items is left out, since the other leaves smaller items for later.
    """
    found = islice(_ways(sizes, counts, room), most)
    found = sorted(found, key=lambda f: (room - sum(f), len(f)))
    kept: list[tuple[int, ...]] = []
    for one in found:
        if not any(_holds(other, one) for other in kept):
            kept.append(one)
    return kept


def best_fit(sizes: list[int], counts: dict[int, int], room: int) -> tuple[int, ...]:
    """Fill ``room`` with the largest available item that fits, again and again; ``sizes`` is ascending."""
    items: list[int] = []
    for size in reversed(sizes):
        n = min(counts[size], room // size)
        items += [size] * n
        room -= n * size
    return tuple(items)


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 4000
                  ) -> list[tuple[tuple[int, ...], int]]:
    """[(lengths in one sequence, number of such sequences)] with few sequences in all.

    Depth-first search: the largest length left is completed by its best-fit
    filling, then by each of its undominated fillings, least waste first, as many
    times as the counts allow.  Best fit keeps small items for the end, so the
    first descent, the best-fit solution, is a good first incumbent.  A
    branch ends when its sequences plus a lower bound for the rest (tokens left,
    and items over half the capacity) cannot beat the incumbent.  The search
    stops at a proven optimum or after ``nodes`` branches beyond the incumbent,
    so the result always places every item.
    """
    def bound(left: dict[int, int]) -> int:
        return max(-(-sum(s * n for s, n in left.items()) // capacity),
                   sum(n for s, n in left.items() if 2 * s > capacity))

    start = {s: n for s, n in counts.items() if n}
    best, best_used, least = None, None, bound(start)
    stack = [(start, (), 0, 0, None)]
    seen = 0
    while stack and (best_used is None or best_used > least and seen < nodes):
        left, items, copies, used, plan = stack.pop()
        if items:
            left = {s: n for s in left if (n := left[s] - copies * items.count(s))}
            used, plan = used + copies, (items, copies, plan)
        if not left:
            if best_used is None or used < best_used:
                best, best_used = plan, used
            continue
        if best_used is not None:
            seen += 1
            if used + bound(left) >= best_used:
                continue
        largest = max(left)
        rest = {**left, largest: left[largest] - 1}
        sizes, room = sorted(rest), capacity - largest
        first = best_fit(sizes, rest, room)
        options = [first, *(f for f in fillings(sizes, rest, room) if f != first)]
        for filling in reversed(options):
            items = (largest, *filling)
            copies = min(left[s] // items.count(s) for s in set(items))
            stack.append((left, items, copies, used, plan))
    out = []
    while best:
        items, copies, best = best
        out.append((items, copies))
    return out[::-1]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, list[np.ndarray]]:
    """Per length: first rank, items per sequence, first sequence and offset of each plan entry."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for items, copies in plan:
        offset = 0
        for size in dict.fromkeys(items):
            each = items.count(size)
            rows.setdefault(size, []).append((taken.get(size, 0), each, sequence, offset))
            taken[size] = taken.get(size, 0) + each * copies
            offset += each * size
        sequence += copies
    return {s: [np.array(c, np.int64) for c in zip(*r)] for s, r in rows.items()}


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every row gets a place of its own, also one with a null or repeated
    ``doc_id``; other columns are carried along.  Each sequence is filled without
    gaps from offset 0.  Equal lengths are in order of ``doc_id`` and ``piece``, so
    where these are unique the result does not depend on partitions.  The pieces
    are stored once in the shared work folder, each with a number that stays with
    it; only their lengths are sorted.
    """
    spark = pieces.sparkSession
    stored = fresh_path(spark, "pieces")
    columns = pieces.columns
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    ranked = global_row_number(pieces.select("doc_id", "piece", "length", "_row"),
                               [F.col(c) for c in ("length", "doc_id", "piece", "_row")], "_rank")
    counts = {r["length"]: r["n"] for r in  # at most ``capacity`` rows
              ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie in 1 to {capacity}")
    before, total = {}, 0
    for size in sorted(counts):
        before[size], total = total, total + counts[size]
    places = _places(complete_bins(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy(zero_copy_only=False)
            ranks = batch.column("_rank").to_numpy(zero_copy_only=False) - 1
            sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                first, each, base, shift = places[size]
                rank = ranks[rows] - before[size]
                at = np.searchsorted(first, rank, "right") - 1
                copy, slot = np.divmod(rank - first[at], each[at])
                sequence[rows], offset[rows] = base[at] + copy, shift[at] + slot * size
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(sequence), pa.array(offset)],
                ["_row", "sequence_id", "offset"])

    placed = ranked.mapInArrow(place, "_row bigint, sequence_id bigint, offset bigint")
    return pieces.join(placed, "_row").select(*columns, "sequence_id", "offset")


def packed_documents(spark, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("ids").alias("ids_crc32")))

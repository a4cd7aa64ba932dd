"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their text, so equal texts lie side by side, and
then by a stored row number.  The order is cut at keys found by counting: each
pass counts rows and bytes below probe keys, and the next pass probes only
inside the intervals where a cut is still too far from its goal.  Once every
cut is within tolerance the rows are exchanged once.  A group of equal texts is
split only where keeping it whole would unbalance the shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import staged

KEY_BITS = 63
STEP_BITS = 9
ROUNDS = KEY_BITS // STEP_BITS


@dataclass(frozen=True, order=True)
class Cut:
    """Rows with (hash, row) at or above this key lie right of the cut; ``rows`` and ``size`` lie left of it."""

    hash: int
    row: int
    rows: int
    size: int


def _count(keys: DataFrame, level: int, cells: set[tuple[int, int]]) -> dict[tuple[int, int], list[tuple[int, int, int]]]:
    """Rows and bytes under each probe key inside ``cells``: at most 2^STEP_BITS probes a cell."""
    within = level % ROUNDS
    part = "hash" if level < ROUNDS else "row"
    parent = F.shiftright(part, KEY_BITS - STEP_BITS * within)
    child = F.shiftright(part, KEY_BITS - STEP_BITS * (within + 1))
    group = F.lit(0).cast("bigint") if level < ROUNDS else F.col("hash")
    if level:
        keys = keys.where(parent.isin(sorted({cell for _, cell in cells})))
    if level >= ROUNDS:
        keys = keys.where(F.col("hash").isin(sorted({g for g, _ in cells})))
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {cell: [] for cell in cells}
    counts = keys.groupBy(group.alias("g"), child.alias("child")).agg(F.count(F.lit(1)), F.sum("size"))
    for g, value, rows, size in sorted(counts.collect()):
        if (g, value >> STEP_BITS) in found:
            found[g, value >> STEP_BITS].append((value, rows, size))
    return found


def find_cuts(keys: DataFrame, goals: list[tuple[str, float, float]]) -> list[Cut]:
    """One cut for each goal (measure, amount left of the cut, tolerance); measure is "rows" or "size"."""
    cuts: list[Cut | None] = [None] * len(goals)
    place = {i: ((0, 0), 0, 0) for i in range(len(goals))}  # cell, then rows and bytes left of it
    for level in range(2 * ROUNDS):
        counted = _count(keys, level, {cell for cell, _, _ in place.values()}) if place else {}
        shift = KEY_BITS - STEP_BITS * (level % ROUNDS + 1)
        for i, (cell, rows, size) in list(place.items()):
            measure, goal, tolerance = goals[i]
            for value, more_rows, more_size in counted[cell]:
                before, after = (rows, rows + more_rows) if measure == "rows" else (size, size + more_size)
                if after < goal and value != counted[cell][-1][0]:
                    rows, size = rows + more_rows, size + more_size
                    continue
                last = level == 2 * ROUNDS - 1
                near_left = goal - before <= after - goal
                if min(abs(goal - before), abs(after - goal)) <= tolerance or last:
                    edge = value if near_left else value + 1
                    left = (rows, size) if near_left else (rows + more_rows, size + more_size)
                    key = (edge << shift, 0) if level < ROUNDS else (cell[0], edge << shift)
                    cuts[i] = Cut(*key, *left)
                    del place[i]
                else:
                    deeper = (0, value) if level < ROUNDS - 1 else (value, 0) if level == ROUNDS - 1 else (cell[0], value)
                    place[i] = (deeper, rows, size)
                break
    return sorted(c for c in cuts if c is not None)


def _interval(cuts: list[Cut], low: int, high: int) -> Column:
    """Number of cuts at or below a row's key, by halving."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    cut = cuts[middle]
    below = F.col("hash") < cut.hash
    if cut.row:
        below = below | ((F.col("hash") == cut.hash) & (F.col("row") < cut.row))
    return F.when(below, _interval(cuts, low, middle)).otherwise(_interval(cuts, middle + 1, high))


def balanced_shards(documents: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Place every row of ``documents`` (doc_id, text) in one of ``shards`` shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, shard (from 0) and slot (place within the shard, gapless
    from 0, in key order).  Shards differ by ``tolerance`` of their mean size,
    or by about one text where texts are longer than that.  Repeated rows are
    placed like any other.  Extra columns are ignored; an empty table gives an
    empty result, and with fewer rows than shards some stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = staged(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 1).alias("hash"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rows, size = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = max(shards, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    goals = [("size", size * i / shards, tolerance * size / shards) for i in range(1, shards)]
    borders = find_cuts(keys, goals) if rows else []
    # Finer cuts by row count keep the tasks of the exchange even.
    finer = find_cuts(keys, [("rows", rows * i / tasks, 0.1 * rows / tasks) for i in range(1, tasks)]) if rows else []
    cuts = sorted(set(borders) | set(finer))
    starts = [Cut(0, 0, 0, 0), *cuts]
    shard_of = [sum(b <= start for b in borders) for start in starts]
    first = [0, *(b.rows for b in borders)]
    offsets = [start.rows - first[shard] for start, shard in zip(starts, shard_of)]
    order = Window.partitionBy("interval").orderBy("hash", "row")
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("interval") + 1)
    return keys.withColumn("interval", _interval(cuts, 0, len(cuts))).select(
        "doc_id",
        "size",
        "text_crc32",
        pick(shard_of).cast("int").alias("shard"),
        (F.row_number().over(order) - 1 + pick([int(x) for x in offsets])).cast("bigint").alias("slot"),
    )

"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector keeps its angles to a few reference directions.  By the triangle
inequality on the sphere these bound the angle between any two vectors, so
their cosine, and times the norms their score.  Candidates are laid out in
short *windows* of one label and similar angles; only windows whose bounds
overlap the scores asked for are scored, in whole numbers.

Anchors meet candidates block by block: both sides are cut into blocks of
bounded size and each pair of blocks is one group, so neither the driver nor a
task ever holds all of either side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

REFERENCES = 16
CANDIDATE_BLOCK = 8_192
ANCHOR_BLOCK = 2_048
WINDOW_ROWS = 64
_AT_ONCE = 256
# Angles are stored as 32-bit floats; the bounds are widened by more than their rounding.
_SLACK = 1e-5
_UNSCORED = np.iinfo(np.int64).min


def labelled_weights(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and weights (floor of ``scale`` times each component) of rows that have all of them, whole and finite."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole).select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("weights"),
    )


def _matrix(column, width: int = 0) -> np.ndarray:
    """Rows of a list column; shorter ones are filled up with zeros, which change no score or angle."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), values.dtype)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def with_angles(vectors: DataFrame, references: int = REFERENCES) -> DataFrame:
    """Add place (a number for each row), norm and angles to ``references`` of the vectors, chosen by a hash of vec_id."""
    chosen = [row.weights for row in vectors.orderBy(F.xxhash64("vec_id"), "weights").select("weights").limit(references).collect()]
    width = max(map(len, chosen), default=0)
    directions = np.zeros((max(1, len(chosen)), width))
    for row, weights in zip(directions, chosen):
        row[: len(weights)] = weights
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1.0)

    def measure(batches):
        for batch in batches:
            weights = _matrix(batch.column("weights"), width).astype(float)
            norm = np.linalg.norm(weights, axis=1)
            cosines = weights[:, :width] @ directions.T / np.maximum(norm, 1.0)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(angles) + 1, dtype=np.int32) * angles.shape[1], angles.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), lists], names=[*batch.schema.names, "norm", "angles"])

    numbered = vectors.withColumn("place", F.monotonically_increasing_id())
    return numbered.mapInArrow(measure, "vec_id bigint, label bigint, weights array<bigint>, place bigint, norm double, angles array<float>")


class Windows:
    """A block of candidates, ordered so that each run of up to ``WINDOW_ROWS`` rows has one label and similar angles."""

    def __init__(self, block: pa.Table):
        angles, label = _matrix(block.column("angles")), block.column("label").to_numpy()
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest, label))
        self.ids, self.weights = block.column("vec_id").to_numpy()[order], _matrix(block.column("weights"))[order]
        angles, label, norm = angles[order], label[order], block.column("norm").to_numpy()[order]
        runs = np.concatenate([[0], np.flatnonzero(np.diff(label)) + 1, [len(label)]])
        self.starts = np.concatenate([np.arange(a, b, WINDOW_ROWS) for a, b in zip(runs, runs[1:])])
        self.ends = np.append(self.starts[1:], len(label))
        self.label = label[self.starts]
        self.least, self.most = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.short, self.long = np.minimum.reduceat(norm, self.starts), np.maximum.reduceat(norm, self.starts)

    def bounds(self, angles: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each anchor can have with any candidate of each window."""
        near, far = np.zeros((len(angles), len(self.starts))), np.full((len(angles), len(self.starts)), np.pi)
        for own, least, most in zip(angles.T.astype(float), self.least.T.astype(float), self.most.T.astype(float)):
            own = own[:, None]
            near = np.maximum(near, np.maximum(own - most, least - own))
            # The angle between two vectors is at most the sum of theirs to a reference, the short way round.
            low, high = own + least, own + most
            turned = (low <= np.pi) & (high >= np.pi)
            far = np.minimum(far, np.where(turned, np.pi, np.maximum(np.minimum(low, 2 * np.pi - low), np.minimum(high, 2 * np.pi - high))))
        top, bottom = np.cos(np.maximum(near - _SLACK, 0)), np.cos(np.minimum(far + _SLACK, np.pi))
        highest = np.where(top > 0, self.long, self.short) * top * norm[:, None]
        lowest = np.where(bottom > 0, self.short, self.long) * bottom * norm[:, None]
        room = 1 + _SLACK * self.long * norm[:, None]
        return lowest - room, highest + room

    def scores(self, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Whole-number scores of each anchor with the candidates of its wanted windows; ``_UNSCORED`` elsewhere."""
        width = min(weights.shape[1], self.weights.shape[1])
        mine, theirs = weights[:, :width], self.weights[:, :width]
        # Doubles are exact, and faster, as long as no sum can pass 2^53.
        if float(np.abs(mine).max(initial=0)) * float(np.abs(theirs).max(initial=0)) * width < 2**53:
            mine, theirs = mine.astype(float), theirs.astype(float)
        out = np.full((len(weights), len(self.ids)), _UNSCORED)
        for window in np.flatnonzero(wanted.any(axis=0)):
            rows, asking = slice(self.starts[window], self.ends[window]), np.flatnonzero(wanted[:, window])
            out[asking, rows] = mine[asking] @ theirs[rows].T
        return out


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    places = np.arange(len(ids))
    if len(ids) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search(same_label: bool, k: int):
    """A function over (anchors, candidates) blocks: the first ``k`` candidates in each score range of each anchor."""

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            windows = Windows(candidates)
            sizes = windows.ends - windows.starts
            for at in range(0, len(anchors), _AT_ONCE):
                part = anchors.slice(at, _AT_ONCE)
                ids, ranges = part.column("vec_id").to_numpy(), part.column("ranges").to_pylist()
                allowed = (part.column("label").to_numpy()[:, None] == windows.label) == same_label
                lowest, highest = windows.bounds(_matrix(part.column("angles")), part.column("norm").to_numpy())
                if same_label:
                    # Windows that surely hold k others (and the anchor) set a floor for all windows.
                    order = np.argsort(-np.where(allowed, lowest, -np.inf), axis=1)
                    enough = np.cumsum(np.take_along_axis(np.where(allowed, sizes, 0), order, 1), 1) > k
                    last = np.take_along_axis(order, enough.argmax(axis=1)[:, None], 1)
                    floor = np.where(enough.any(axis=1)[:, None], np.take_along_axis(lowest, last, 1), -np.inf)
                    wanted = allowed & (highest >= floor)
                else:
                    least = np.array([min(r["low"] for r in own) for own in ranges], float)[:, None]
                    most = np.array([max(r["high"] for r in own) for own in ranges], float)[:, None]
                    wanted = allowed & (highest >= least) & (lowest <= most)
                scores = windows.scores(_matrix(part.column("weights")), wanted)
                for anchor, row, own in zip(ids, scores, ranges):
                    scored = np.flatnonzero((row != _UNSCORED) & (windows.ids != anchor))
                    row, others = row[scored], windows.ids[scored]
                    for number, wish in enumerate(own):
                        inside = np.flatnonzero((row >= wish["low"]) & (row <= wish["high"]))
                        best = inside[_first(others[inside], row[inside], k)]
                        found.append((np.full(len(best), anchor), np.full(len(best), number), others[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([c.astype(np.int64) for c in columns], names=["anchor_id", "range", "vec_id", "score"])

    return search


def first_in_ranges(anchors: DataFrame, candidates: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` candidates of the same label, or of other ones, in each score range of each anchor.

    ``candidates`` come from ``with_angles``; ``anchors`` have ranges too, an
    array of low and high.  Returns anchor_id, range (its place in the
    array), rank, vec_id and score.  A candidate with an anchor's id is left out.
    """
    side = lambda df, rows: max(1, -(-df.count() // rows))
    anchor_blocks, candidate_blocks = side(anchors, ANCHOR_BLOCK), side(candidates, CANDIDATE_BLOCK)
    block = lambda blocks: F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = anchors.withColumns({"row_block": block(anchor_blocks)}).withColumn("column_block", every(candidate_blocks))
    right = candidates.withColumns({"column_block": block(candidate_blocks)}).withColumn("row_block", every(anchor_blocks))
    keys = ["row_block", "column_block"]
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(_search(same_label, k), "anchor_id bigint, range bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score well below the positive.

    ``vectors`` have vec_id, label and weights (see ``labelled_weights``);
    ``anchors`` is a condition that picks the anchors among them.  A negative
    scores between ``least_percent`` and ``most_percent`` of the positive.
    Higher scores come first, ties go to the smaller vec_id.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Repeated rows take a rank each; a repeated anchor or
    positive counts once.  Vectors of different length agree on their common
    part.  Anchors without positives or negatives, and empty tables, give no rows.
    """
    measured = stored(with_angles(vectors))
    chosen = measured.where(anchors)
    chosen = chosen.groupBy("vec_id").agg(F.min(F.struct("label", "weights", "place", "norm", "angles")).alias("first")).select("vec_id", "first.*")
    wide = F.array(F.struct(F.lit(_UNSCORED + 1).alias("low"), F.lit(np.iinfo(np.int64).max).alias("high")))
    best = stored(first_in_ranges(chosen.withColumn("ranges", wide), measured, True, positives))
    # Whole-number limits: the least score not below, and the greatest not above, the given shares.
    hundredth = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(
            F.collect_set(
                F.struct(
                    F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score"),
                    (-hundredth(F.col("score") * -least_percent)).alias("low"),
                    hundredth(F.col("score") * most_percent).alias("high"),
                )
            )
        ).alias("ranges")
    )
    asked = stored(chosen.join(ranges, "vec_id"))
    found = first_in_ranges(asked, measured, False, negatives)
    positive = asked.select(F.col("vec_id").alias("anchor_id"), F.posexplode("ranges").alias("range", "asked")).select("anchor_id", "range", "asked.*")
    return found.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

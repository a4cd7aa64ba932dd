"""Packing of tokenised documents into training sequences by vector best-fit.

Every piece of a document takes up tokens, one document place and an attention
cost (its length squared) of its sequence.  Pieces are placed from long to
short; each goes where it fits under all three capacities and leaves the
smallest weighted residual.  Pieces of one length are interchangeable, so the
plan is made from the number of pieces of each length: at most as many rows as
a sequence has tokens, however many documents there are.  Spark then numbers
the pieces of each length and looks up the place of each number in the plan.
"""

from __future__ import annotations

import os
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import staged
from loanbook.llm.tokens import tokenizer


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much the unused part of each capacity counts when choosing one."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def whole(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


@dataclass(frozen=True)
class Plan:
    """Runs of pieces: those of ``length`` numbered from ``rank`` on go to the sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted((self.length << 44) + self.rank, (length << 44) + rank, side="right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def best_fit(counts: dict[int, int], capacity: Capacity = Capacity()) -> Plan:
    """Place ``counts[length]`` pieces of each length; every length must fit into an empty sequence."""
    whole, weights = capacity.whole(), np.array(capacity.weights)
    left = np.zeros((0, 3), np.int64)  # residual capacities of each group of like sequences
    first, many = np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, rank, todo = np.array([length, 1, length * length]), 0, counts[length]
        while todo:
            fits = np.flatnonzero((left >= need).all(axis=1) & (many > 0))
            if len(fits):
                group = fits[np.argmin((((left[fits] - need) / whole) ** 2) @ weights)]
                taken = min(todo, int(many[group]))
            else:
                each = int((whole // need).min())
                taken = max(1, todo // each)
                left, first, many = np.vstack([left, whole]), np.append(first, sequences), np.append(many, taken)
                group, sequences = len(left) - 1, sequences + taken
            runs.append((length, rank, int(first[group]), capacity.tokens - int(left[group, 0])))
            rest = left[group] - need
            if rest[0] > 0:
                left, first, many = np.vstack([left, rest]), np.append(first, first[group]), np.append(many, taken)
            first[group] += taken
            many[group] -= taken
            rank, todo = rank + taken, todo - taken
        open_groups = many > 0
        left, first, many = left[open_groups], first[open_groups], many[open_groups]
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def pieces(documents: DataFrame, folder: str, longest: int, end: int = 2) -> DataFrame:
    """Token pieces of at most ``longest`` ids of each document, its ids followed by ``end``; the first may be shorter."""
    closing = array("I", [end]).tobytes()

    def cut(batches):
        encode = tokenizer(folder).encode
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + closing
                size = len(ids) // 4
                edges = [0, *range((size - 1) % longest + 1, size + 1, longest)]
                for piece, (low, high) in enumerate(zip(edges, edges[1:])):
                    rows.append((row, piece, low, high - low, zlib.crc32(ids[4 * low : 4 * high])))
            table = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch.column("doc_id").take(pa.array(table[:, 0])), *map(pa.array, table[:, 1:].T)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_documents(documents: DataFrame, capacity: Capacity = Capacity(), tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into few sequences under ``capacity``.

    Returns one row per piece: doc_id, piece (from 0), start and length in its
    document's ids, ids_crc32, sequence_id and offset (place in the sequence,
    gapless from 0).  Only documents longer than a sequence are cut.  A null or
    empty text is one piece holding the end token; repeated rows are packed
    like any other; extra columns are ignored; an empty table gives an empty
    result.  The tokenizer's files are read from ``tokenizer_folder``, by
    default that of the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    longest = min(capacity.tokens, int(capacity.attention**0.5))
    cut = staged(
        pieces(documents, folder, longest).withColumn(
            "bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        )
    )
    # Pieces of one length are numbered bucket by bucket, so that a frequent length is shared out.
    counted = staged(cut.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    starts = staged(counted.select("length", "bucket", before.alias("before")))
    plan = best_fit({length: n for length, n in counted.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(within)).join(starts, ["length", "bucket"])

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = plan.place(length, rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.selectExpr(
        "doc_id", "cast(piece as int) piece", "start", "length", "ids_crc32", "before + number - 1 as rank"
    ).mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")

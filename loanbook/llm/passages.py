"""Passages that repeat across documents, by a sparse suffix array.

Only suffixes at content-selected places are kept: a place is a minimiser if
its run of ``GRAM`` words has the least hash in some window of ``WINDOW``
places.  Equal passages select equal places, and every passage of at least
``GRAM + WINDOW - 1`` words has one.  Suffixes whose first run occurs only once
are dropped.  The rest are dealt out by that run and sorted by the words that
follow; neighbours are compared, and their match is extended to the left and
right.

Where a run begins more suffixes than are compared with each other, two of
them may share more to the left than their neighbours do.  There a suffix is
kept at every word from which a passage could hold the run, so that equal
passages begin at kept suffixes and meet as equals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import staged, stored
from loanbook.llm.words import hashed_rows, mix

GRAM = 16
WINDOW = 32
NEIGHBOURS = 6
_NONE = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick, fill: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``width`` values from each place on; width is a power of two."""
    step = 1
    while step < width:
        values = pick(values, np.append(values[step:], np.full(min(step, len(values)), fill)))
        step *= 2
    return values


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on; without meaning where fewer are left."""
    ahead = lambda values, n: np.append(values[n:], np.zeros(min(n, len(values)), np.uint64))
    whole, done, part, width = np.zeros(len(hashes), np.uint64), 0, hashes, 1
    while done < size:
        if size & width:
            whole = mix(whole * np.uint64(3) + ahead(part, done))
            done += width
        part = mix(part * np.uint64(3) + ahead(part, width))
        width *= 2
    return whole


def minimisers(hashes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (into ``hashes``) of the suffixes to keep, and the hash of the run of words at each."""
    ends = np.repeat(index[1:], np.diff(index))
    runs = np.where(np.arange(len(hashes)) + GRAM <= ends, _runs(hashes, GRAM), _NONE)
    least = _sliding(runs, WINDOW, np.minimum, _NONE)
    highest = _sliding(np.append(np.zeros(WINDOW - 1, np.uint64), least), WINDOW, np.maximum, np.uint64(0))[: len(runs)]
    kept = np.flatnonzero((highest == runs) & (runs != _NONE))
    return kept, runs[kept]


def _suffixes(documents: DataFrame) -> DataFrame:
    def select(batches):
        for batch in batches:
            for low, high, hashes, index in hashed_rows(batch.column("text")):
                places, runs = minimisers(hashes, index)
                row = np.searchsorted(index, places, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low).take(pa.array(row)), pa.array(places - index[row]), pa.array(runs.view(np.int64))],
                    names=["doc_id", "place", "run"],
                )

    return documents.select("doc_id", "text").mapInArrow(select, "doc_id bigint, place bigint, run bigint")


def _array(documents: DataFrame, least: int) -> DataFrame:
    """The suffixes to sort: at a document's places in ``few``, and at every start of a passage around those in ``many``.

    ``run`` is a hash of the first GRAM words and ``right`` and ``left`` are
    the words from the place on and, backwards, before it, four bytes each.
    For the starts, ``run`` covers all ``least`` words; the others are null.
    """
    before = least - GRAM

    def read(batches):
        for batch in batches:
            for low, high, hashes, index in hashed_rows(batch.column("text")):
                doc, sizes = batch.column("doc_id").slice(low, high - low), np.diff(index)

                def places(name):
                    lists = batch.column(name).slice(low, high - low)
                    row, at = np.repeat(np.arange(high - low), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
                    known = at + GRAM <= sizes[row]
                    return row[known], at[known]

                row, at = places("few")
                short = ((hashes >> np.uint64(32)) | np.uint64(1)).astype(">u4")  # 0 marks the end of the text
                line = np.concatenate([np.zeros(before, ">u4"), short, np.zeros(least, ">u4")])
                start, ahead, back = (index[row] + at + before)[:, None], np.arange(least), np.arange(before)
                right = np.where(at[:, None] + ahead < sizes[row][:, None], line[start + ahead], 0).astype(">u4")
                left = np.where(back < at[:, None], line[start - 1 - back], 0).astype(">u4")
                pack = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * x.shape[1]), len(x), [None, pa.py_buffer(x.tobytes())]).cast(pa.binary())
                runs = _runs(hashes, GRAM)[index[row] + at].view(np.int64)
                yield pa.RecordBatch.from_arrays([doc.take(pa.array(row)), pa.array(at), pa.array(runs), pack(right), pack(left)], names=names)

                row, at = places("many")
                first, last = index[row] + np.maximum(at - before, 0), np.minimum(index[row] + at, index[row + 1] - least)
                real = first <= last
                marks = np.bincount(first[real], minlength=len(hashes) + 1) - np.bincount(last[real] + 1, minlength=len(hashes) + 1)
                starts = np.flatnonzero(np.cumsum(marks) > 0)
                row = np.searchsorted(index, starts, side="right") - 1
                none = pa.nulls(len(starts), pa.binary())
                runs = _runs(hashes, least)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays([doc.take(pa.array(row)), pa.array(starts - index[row]), pa.array(runs), none, none], names=names)

    names = ["doc_id", "place", "run", "right", "left"]
    return documents.select("doc_id", "text", "few", "many").mapInArrow(read, "doc_id bigint, place bigint, run bigint, right binary, left binary")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words each pair of rows shares."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(1), differs.argmax(1), a.shape[1])


def _matches(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """Spans of sorted suffixes that agree with a neighbour of another document on at least ``least`` words."""
    n = batch.num_rows
    doc, place, run = (batch.column(name).to_numpy() for name in ("doc_id", "place", "run"))
    words = {side: np.frombuffer(b"".join(batch.column(side).to_pylist()), ">u4").reshape(n, -1) for side in ("right", "left")}
    rows = [np.zeros((4, 0), np.int64)]
    for step in range(1, min(NEIGHBOURS + 1, n)):
        mine = np.flatnonzero((run[step:] == run[:-step]) & (doc[step:] != doc[:-step]))
        near = mine + step
        right, left = (_common(words[side][mine], words[side][near]) for side in ("right", "left"))
        for a, b in ((mine, near), (near, mine)):
            rows.append(np.stack([doc[a], place[a] - left, place[a] + right, doc[b]])[:, right + left >= least])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(rows)], names=["doc_id", "first", "last", "other"])


def repeated_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Spans of ``documents`` (doc_id, text) of at least ``least_words`` words that also stand in another document.

    Returns doc_id, first_word and end_word (from 0, end excluded) and
    other_doc_id, the smallest document that a part of the span was matched
    with.  Overlapping matches are joined.  Words are runs of non-white-space
    bytes, A-Z lower-cased.  Every shared passage of ``least_words`` is found;
    that is at least 47, the length from which a passage is sure to hold a
    selected place.  Null, empty and shorter texts have no spans, nor do rows
    with a null doc_id; rows that share a doc_id are read as one document and
    do not match each other; extra columns are ignored.
    """
    if least_words < GRAM + WINDOW - 1:
        raise ValueError(f"least_words must be {GRAM + WINDOW - 1} or more")
    documents = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    suffixes = stored(_suffixes(documents))
    # Up to NEIGHBOURS + 1 suffixes with the same first run are all compared with each other.
    repeated = suffixes.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run", (F.col("n") > NEIGHBOURS + 1).alias("crowded"))
    those = lambda crowded: F.collect_set(F.when(F.col("crowded") == crowded, F.col("place")))
    places = suffixes.join(staged(repeated), "run").groupBy("doc_id").agg(those(False).alias("few"), those(True).alias("many"))
    array = stored(_array(documents.join(staged(places), "doc_id"), least_words))

    def compare(batches):
        kept = None
        for batch in batches:
            if kept is not None:
                batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows:
                yield _matches(batch, least_words)
                kept = batch.slice(max(0, batch.num_rows - NEIGHBOURS))

    spans = "doc_id bigint, first bigint, last bigint, other bigint"
    near = array.where("right is not null").repartition("run").sortWithinPartitions("run", "right", "doc_id", "place").mapInArrow(compare, spans)
    starts = array.where("right is null").select("run", "doc_id", "place")
    shared = starts.groupBy("run").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    other = F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    # Stored first, so that Spark can split the join where one start is very frequent.
    equal = starts.join(stored(shared), "run").select("doc_id", F.col("place").alias("first"), (F.col("place") + least_words).alias("last"), other.alias("other"))
    by_start = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        near.union(equal)
        .withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(by_start))
        .groupBy("doc_id", "span")
        .agg(F.min("first").alias("first_word"), F.max("last").alias("end_word"), F.min("other").alias("other_doc_id"))
        .drop("span")
    )

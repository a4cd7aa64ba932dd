"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is the set of its distinct word shingles.  Documents with equal
sets form one class, and only classes are compared:

1. Each class posts its signature in bands of two coordinates.  Unrelated
   documents often agree in one coordinate, ever more of them as a corpus
   grows, but seldom in both of a band.
2. Bands are put in order of rarity.  Two signatures that share at least
   ``SHARED_BANDS`` of them share one among the rarest
   ``bands - SHARED_BANDS + 1`` of each, so only those are posted (the
   prefix); values that a common passage gives to many unrelated documents
   sort last and are skipped.
3. In every posting list the most central class is compared with all others.
   Its links gather a group of copies of any size with one comparison each.
4. Lists that still hold several components compare the members outside the
   central one with the rest, so no link between components is missed.  Short
   lists do so pair by pair; the members of long ones meet in blocks, which
   count common shingles and return only links that join something new.

Pairs above the match threshold are confirmed on their full shingle sets.
A link of similarity 0.8 misses the default thresholds, 24 matches in 48 and
4 shared bands in 24, with a probability of about one in a million.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import components
from loanbook.llm.storage import if_small, staged
from loanbook.llm.words import hashed_rows, mix

COORDINATES = 48
MATCHES = 24
SHARED_BANDS = 4
LONG_LIST = 32
BLOCK = 128


def shingle_rows(hashes: np.ndarray, index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``size`` words for each row, and where each row's begin (n_rows + 1 values).

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(index)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    joined = np.zeros(len(hashes), np.uint64)
    room = np.repeat(index[1:], counts) - np.arange(len(hashes))
    for step in range(size):
        word = np.where(room > step, padded[step : step + len(hashes)], np.uint64(0))
        joined = mix(joined * np.uint64(3) + word + np.uint64(1))
    owned = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    keep = np.arange(len(hashes)) - np.repeat(index[:-1], counts) < np.repeat(owned, counts)
    return joined[keep], np.append(0, np.cumsum(owned))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) > 1 else values


def _digest(shingles: np.ndarray) -> np.uint64:
    """One integer for a set of shingles."""
    return mix(shingles * np.uint64(5)).sum() + np.uint64(len(shingles))


def fingerprints(documents: DataFrame, shingle_words: int, coordinates: int = COORDINATES) -> DataFrame:
    """Per document: doc_id, n_shingles, ``node`` (a digest of its shingle set) and its MinHash signature.

    ``bands`` has one value for every two coordinates, ``signature`` the lowest
    byte of each coordinate, eight of them to an integer.
    """
    n_bands, n_packed = coordinates // 2, -(-coordinates // 8)
    factors = np.random.default_rng(20).integers(0, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def fingerprint(batches):
        for batch in batches:
            for low, high, hashes, index in hashed_rows(batch.column("text")):
                shingles, first = shingle_rows(hashes, index, shingle_words)
                filled = np.diff(first) > 0
                signature = np.zeros((high - low, 8 * n_packed), np.uint64)
                if len(shingles):
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(shingles * factor, first[:-1][filled])
                        signature[filled, k] = least >> np.uint64(32)
                bands = mix(signature[:, 0 : 2 * n_bands : 2] << np.uint64(32) | signature[:, 1 : 2 * n_bands : 2]).astype(np.uint32).view(np.int32)
                packed = signature.astype(np.uint8).view(np.int64)
                sizes = np.zeros(high - low, np.int64)
                nodes = np.zeros(high - low, np.uint64)
                for row in np.flatnonzero(filled):
                    own = _distinct(shingles[first[row] : first[row + 1]])
                    sizes[row], nodes[row] = len(own), _digest(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low),
                        pa.array(sizes),
                        pa.array(nodes.view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), n_bands).cast(pa.list_(pa.int32())),
                        pa.FixedSizeListArray.from_arrays(pa.array(packed.ravel()), n_packed).cast(pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "node", "bands", "signature"],
                )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        fingerprint, "doc_id bigint, n_shingles bigint, node bigint, bands array<int>, signature array<bigint>"
    )


def _shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """For each text: node and its sorted distinct shingles (64-bit integers, packed)."""

    def gather(batches):
        for batch in batches:
            for low, high, hashes, index in hashed_rows(batch.column("text")):
                shingles, first = shingle_rows(hashes, index, shingle_words)
                own = [_distinct(shingles[first[row] : first[row + 1]]) for row in range(high - low)]
                nodes = np.array([_digest(x) for x in own], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array([x.tobytes() for x in own], pa.binary())], names=["node", "shingles"]
                )

    return documents.select("text").mapInArrow(gather, "node bigint, shingles binary")


def _agreement(a: str, b: str, coordinates: int) -> Column:
    """In how many coordinates two signatures have the same byte."""

    def differing(place: int) -> Column:
        bits = F.col(a)[place].bitwiseXOR(F.col(b)[place])
        folded = reduce(Column.bitwiseOR, [F.shiftrightunsigned(bits, k) for k in range(8)])
        return F.bit_count(folded.bitwiseAND(F.lit(0x0101010101010101)))

    return F.lit(coordinates) - reduce(Column.__add__, map(differing, range(-(-coordinates // 8))))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets have at least ``percent`` / 100 similarity."""

    def confirm(batches):
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                shared = len(left) + len(right) - len(_distinct(np.concatenate([left, right])))
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    right = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    return pairs.join(left, "b").join(right, "a").select("a", "b", "left", "right").mapInArrow(confirm, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    coordinates: int = COORDINATES,
    matches: int = MATCHES,
) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id connected to it, itself included) and kept (doc_id =
    component_id).  Words are runs of non-white-space bytes, A-Z lower-cased.
    A document without words (null, empty or blank text) has an empty set, is
    linked with nothing and stays.  Rows that repeat a text, or a whole row,
    belong to one component; a null doc_id never names a component, and such a
    row is kept only where its component has no other.  Extra columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    prints = staged(fingerprints(documents, shingle_words, coordinates))
    filled = prints.where("n_shingles > 0")
    classes = staged(filled.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.min("n_shingles").alias("n")))

    # Sets of fewer than `least` shingles cannot reach the similarity with a different set.
    least = -(-percent // max(1, 100 - percent))
    chosen = filled.where(F.col("n_shingles") >= least).select("doc_id", "node", "n_shingles", "bands", "signature")
    chosen = staged(
        chosen.join(classes.select("node", "least_id"), "node")
        .where(F.col("doc_id").eqNullSafe(F.col("least_id")))
        .select("node", "n_shingles", "bands", "signature", "doc_id")
        .dropDuplicates(["node"])
    )
    joined = _linked(documents, chosen, shingle_words, percent, coordinates, matches)
    labelled = classes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = staged(labelled.join(staged(smallest), "component").select("node", "component_id"))
    return (
        filled.select("node", "doc_id", "n_shingles")
        .join(labels, "node")
        .select("doc_id", "n_shingles", "component_id")
        .union(prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _linked(
    documents: DataFrame, chosen: DataFrame, shingle_words: int, percent: int, coordinates: int, matches: int
) -> DataFrame:
    """The component of each class (node, component) that is similar to another; the smallest of each is left out."""
    bands = coordinates // 2
    prefix = bands - SHARED_BANDS + 1
    posted = chosen.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("posting"))
    met = staged(posted.groupBy("posting").agg(F.count(F.lit(1)).alias("met")).where("met > 1"))
    # A class's own bands come first in order of rarity and fill that part of its prefix.
    ranked = (
        posted.join(met, "posting")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("met", "posting"))).alias("shared"))
        .withColumn("room", F.lit(prefix - bands) + F.size("shared"))
        .where("room > 0")
    )
    central = F.aggregate("shared", F.lit(0).cast("bigint"), lambda n, x: n + x["met"])
    lists = staged(
        ranked.withColumn("weight", central)
        .select("node", "weight", F.explode(F.slice("shared", F.lit(1), F.col("room"))).alias("entry"))
        .select(F.col("entry.posting").alias("posting"), "node", "weight")
    )
    centres = staged(
        lists.groupBy("posting")
        .agg(F.max(F.struct("weight", "node")).alias("top"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
        .select("posting", F.col("top.node").alias("centre"))
    )
    seen = lists.join(centres, "posting").where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    first = staged(_checked(documents, staged(seen), chosen, shingle_words, percent, coordinates, matches))

    # Lists with several components left: members outside the centre's component meet all others.
    joined = components(first)
    where = staged(
        lists.join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select("posting", "node", "component")
    )
    centre_of = centres.join(joined.withColumnRenamed("node", "centre"), "centre", "left").select(
        "posting", F.coalesce("component", "centre").alias("main")
    )
    placed = staged(where.join(staged(centre_of), "posting").withColumn("inside", F.col("component") == F.col("main")))
    sizes = placed.groupBy("posting").agg(F.count(F.lit(1)).alias("members"), F.min("inside").alias("closed"))
    open_lists = staged(sizes.where("not closed").select("posting", (F.col("members") > LONG_LIST).alias("long")))
    placed = staged(placed.join(open_lists, "posting"))
    met = _met_in_blocks(documents, placed.where("long").groupBy("main", "node").agg(F.min("inside").alias("inside")), chosen, shingle_words, percent)
    placed = staged(placed.where("not long").join(chosen.select("node", "n_shingles", "signature"), "node"))
    outside = placed.where("not inside").alias("x")
    rest = placed.alias("y")
    similar = (
        (F.col("x.component") != F.col("y.component"))
        & (F.col("y.inside") | (F.col("x.node") < F.col("y.node")))
        & (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * percent)
        & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * percent)
        & (_agreement("x.signature", "y.signature", coordinates) >= matches)
    )
    across = (
        outside.join(rest, (F.col("x.posting") == F.col("y.posting")) & similar)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    second = staged(_checked(documents, staged(across), chosen, shingle_words, percent, coordinates, matches).union(met))
    return joined if second.isEmpty() else components(joined.toDF("a", "b").union(second))


def _met_in_blocks(documents: DataFrame, members: DataFrame, chosen: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between members (main, node, inside) of each ``main`` component's lists, of which at least one is outside.

    Both sides are dealt into blocks of about ``BLOCK`` sets, so a task never
    holds more than two blocks however large a group is.
    """
    members = staged(members)
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = staged(
        members.groupBy("main").agg(blocks(F.count_if(~F.col("inside"))).alias("rows"), blocks(F.count(F.lit(1))).alias("columns"))
    )
    dealt = members.join(sizes, "main")
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = dealt.where("not inside").select("main", "node", "inside", own(F.col("rows")).alias("row"), every("columns").alias("column"), F.lit(True).alias("asks"))
    asked = dealt.select("main", "node", "inside", every("rows").alias("row"), own(F.col("columns")).alias("column"), F.lit(False).alias("asks"))
    sets = _sets_of(documents, members.select("node").distinct(), chosen, shingle_words)

    def meet(table: pa.Table) -> pa.Table:
        node, inside, asks = (table.column(name).to_numpy() for name in ("node", "inside", "asks"))
        shingles = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in shingles])
        there = np.flatnonzero(~asks)
        posted = np.concatenate([shingles[i] for i in there]) if len(there) else np.zeros(0, np.uint64)
        order = np.argsort(posted, kind="stable")
        posted, holder = posted[order], np.repeat(np.arange(len(there)), sizes[there])[order]
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while root.get(x, x) != x:
                x = root[x]
            return x

        links = []
        for i in np.flatnonzero(asks):
            low, high = (np.searchsorted(posted, shingles[i], side=side) for side in ("left", "right"))
            count = high - low
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            shared = np.bincount(holder[at], minlength=len(there))
            similar = 100 * shared >= percent * (sizes[i] + sizes[there] - shared)
            for j in there[similar]:
                # All members inside the component stand for one.
                a, b = top(int(node[i])), top(-1 if inside[j] else int(node[j]))
                if a != b:
                    root[a] = b
                    links.append((int(node[i]), int(node[j])))
        return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))

    return asking.union(asked).join(sets, "node").groupBy("main", "row", "column").applyInArrow(meet, "a bigint, b bigint")


def _checked(
    documents: DataFrame, pairs: DataFrame, chosen: DataFrame, shingle_words: int, percent: int, coordinates: int, matches: int
) -> DataFrame:
    """The pairs (a, b) that agree in enough coordinates and whose full sets are similar."""
    side = chosen.select("node", F.col("n_shingles").alias("n"), "signature")
    likely = (
        pairs.join(side.toDF("b", "n_b", "signature_b"), "b")
        .join(side.toDF("a", "n_a", "signature_a"), "a")
        .where(f"100 * n_a >= {percent} * n_b and 100 * n_b >= {percent} * n_a")
        .where(_agreement("signature_a", "signature_b", coordinates) >= matches)
        .select("a", "b")
    )
    likely = staged(likely)
    needed = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return _confirmed(likely, _sets_of(documents, needed, chosen, shingle_words), percent)


def _sets_of(documents: DataFrame, nodes: DataFrame, chosen: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle sets of the classes ``nodes``, read again from one document of each."""
    ids = staged(chosen.join(nodes, "node").select(F.col("doc_id").alias("_id")).distinct())
    texts = documents.join(if_small(ids), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return staged(_shingle_sets(texts, shingle_words))

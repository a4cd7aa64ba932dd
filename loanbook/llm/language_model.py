"""Class-based language model: exchange clustering of the whole vocabulary, smoothed transitions and emissions.

The probability of a word is that of its class after the previous word's class
times that of the word within its class.  Clustering starts from the most
frequent words.  Then, in each sweep, all words move at once to the class that
fits the classes of their neighbours best; only the class-by-class table is
gathered.  Absolute discounting frees mass in each class for unseen words, which
count as one type.  A document begins and ends at a boundary, a class of its own.

Counts and classes of all words stay distributed.  Only the frequent ones, at
most ``FREQUENT`` of them, are sent to every task; the rest are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import staged, stored
from loanbook.llm.words import hashed_rows

FREQUENT = 300_000
SEEDS = 600
CLASSES = 32
SWEEPS = 2
# Classes beside the clustered ones: words without a class (later: unseen words), and the boundary.
NONE, BOUNDARY = CLASSES, CLASSES + 1
WIDTH = CLASSES + 2
TRANSITION_PRIOR = 5.0


@dataclass
class Model:
    """``words`` is sorted; ``group`` holds the class of each, ``inside`` the tokens of each class."""

    words: np.ndarray
    counts: np.ndarray
    group: np.ndarray
    transition: np.ndarray
    inside: np.ndarray
    tokens: int
    types: int
    documents: int
    discount: float

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.tokens + self.types + 1))


def _count_words(documents: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            for _, _, hashes, _ in hashed_rows(batch.column("text")):
                words, n = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _places(words: np.ndarray, hashes: np.ndarray, missing: int) -> np.ndarray:
    """Index of each hash in the sorted ``words``, or ``missing``."""
    if not len(words):
        return np.full(len(hashes), missing)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, place, missing)


def _with_boundaries(values: np.ndarray, index: np.ndarray, boundary: int) -> np.ndarray:
    """``values`` of all rows in a line, with a boundary before each row and one after the last."""
    return np.append(np.insert(values, index[:-1], boundary), boundary)


def _encoded(documents: DataFrame, words: np.ndarray) -> DataFrame:
    """Each text as places of its words in ``words``, and the hashes of those that are not there, so texts are hashed once."""

    def encode(batches):
        for batch in batches:
            for _, _, hashes, index in hashed_rows(batch.column("text")):
                hashes = hashes.view(np.int64)
                line = _places(words, hashes, len(words))
                others = line == len(words)
                ends = np.append(0, np.cumsum(others))[index]
                lists = [(index, line.astype(np.int32)), (ends, hashes[others])]
                columns = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values)) for at, values in lists]
                yield pa.RecordBatch.from_arrays(columns, names=["line", "others"])

    return documents.select("text").mapInArrow(encode, "line array<int>, others array<bigint>")


def _lines(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows of an encoded batch in a line with boundaries between them: places (``size``: not held) and hashes of the rest."""
    column = batch.column("line")
    values, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
    line = _with_boundaries(values, offsets - offsets[0], size + 1)
    text = np.zeros(len(line), np.int64)
    text[line == size] = batch.column("others").flatten().to_numpy()
    return line, text


def _bigrams(encoded: DataFrame, held: int, top: np.ndarray) -> np.ndarray:
    """How often each of the words at ``top``, any other word or a boundary follows another."""
    size = len(top) + 2
    place = np.full(held + 2, size - 2)
    place[top], place[-1] = np.arange(len(top)), size - 1

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            line = place[_lines(batch, held)[0]]
            total += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    found = encoded.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(size, size)


def _nlogn(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 6) -> np.ndarray:
    """Assign all but the last two rows of ``bigrams`` to ``classes`` classes; those two keep classes of their own."""
    size = len(bigrams)
    group = np.append(np.arange(size - 2) % classes, [classes, classes + 1])
    member = np.zeros((size, classes + 2))
    member[np.arange(size), group] = 1
    right, left = bigrams @ member, bigrams.T @ member  # by class of the next and of the previous word
    table = member.T @ right
    own = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for word in range(size - 2):
            old, after, before, twice = group[word], right[word].copy(), left[word].copy(), bigrams[word, word]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            rows, columns, corner = table[:classes], table[:, :classes].T, table[own, own]
            gain = (_nlogn(rows + after) - _nlogn(rows)).sum(1) + (_nlogn(columns + before) - _nlogn(columns)).sum(1)
            gain += _nlogn(corner + after[own] + before[own] + twice) + _nlogn(corner)
            gain -= _nlogn(corner + after[own]) + _nlogn(corner + before[own])
            for sums, more in ((rows.sum(1), after.sum() + twice), (columns.sum(1), before.sum() + twice)):
                gain -= _nlogn(sums + more) - _nlogn(sums)
            new = int(np.argmax(gain))
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            if new != old:
                group[word], moved = new, moved + 1
                for near, step in ((right, bigrams[:, word]), (left, bigrams[word])):
                    near[:, old] -= step
                    near[:, new] += step
        if not moved:
            break
    return group


def _listed(own: np.ndarray, codes: np.ndarray, by_class: bool = False) -> pa.RecordBatch:
    """One row for each word (or class) in ``own``, with the list of its codes."""
    order = np.argsort(own, kind="stable")
    own, codes = own[order], codes[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))[: len(own)]
    names, none = pa.array(own[first].astype(np.int64)), pa.nulls(len(first), pa.int64())
    seen = pa.ListArray.from_arrays(pa.array(np.append(first, len(own)).astype(np.int32)), pa.array(codes.astype(np.int64)))
    return pa.RecordBatch.from_arrays([none, seen, names] if by_class else [names, seen, none], names=["word", "seen", "class"])


def _beside(encoded: DataFrame, words: np.ndarray, group: np.ndarray, by_class: bool = False) -> DataFrame:
    """How often each word has a neighbour of each class, as far as ``words`` holds the neighbour: word, seen and class.

    ``seen`` lists ``n * 2 * WIDTH + slot``.  Slots below ``WIDTH`` are classes
    of the next word, the others of the previous one.  A word may have several
    rows.  With ``by_class`` the words that are held are counted together by
    class, and word is null; otherwise class is null.
    """

    def count(batches):
        size = len(words)
        known = np.append(group, [-1, BOUNDARY])
        own_row = known if by_class else np.arange(size + 2)
        total = np.zeros((WIDTH if by_class else size) * 2 * WIDTH, np.int64 if by_class else np.int32)
        for batch in batches:
            line, text = _lines(batch, size)
            classes = known[line]
            rest = []
            for own, near, hashes, first in ((line[:-1], classes[1:], text[:-1], 0), (line[1:], classes[:-1], text[1:], WIDTH)):
                held, other = (own < size) & (near >= 0), (own == size) & (near >= 0)
                code = own_row[own[held]] * (2 * WIDTH) + near[held] + first
                if by_class:
                    total += np.bincount(code, minlength=len(total))
                else:
                    np.add.at(total, code, 1)
                rest.append((hashes[other], near[other] + first + 2 * WIDTH))
            yield _listed(*map(np.concatenate, zip(*rest)))
        pair = np.flatnonzero(total)
        own, slot = pair // (2 * WIDTH), pair % (2 * WIDTH)
        yield _listed(own if by_class else words[own], total[pair].astype(np.int64) * (2 * WIDTH) + slot, by_class)

    return encoded.mapInArrow(count, "word bigint, seen array<bigint>, class bigint")


def _beside_others(encoded: DataFrame, words: np.ndarray) -> DataFrame:
    """Every word next to one that ``words`` does not hold: word, near and the first slot of that side."""

    def pairs(batches):
        size = len(words)
        for batch in batches:
            line, text = _lines(batch, size)
            text = np.where(line < size, np.append(words, [0, 0])[line], text)
            for own, near, first in ((slice(None, -1), slice(1, None), 0), (slice(1, None), slice(None, -1), WIDTH)):
                at = (line[own] <= size) & (line[near] == size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text[own][at]), pa.array(text[near][at]), pa.array(np.full(at.sum(), first))], names=["word", "near", "first"]
                )

    return encoded.mapInArrow(pairs, "word bigint, near bigint, first bigint")


def _neighbours(batch: pa.RecordBatch, into: np.ndarray, rows: int) -> np.ndarray:
    """The neighbours of a batch's words by slot, each word's added to its row of ``into``."""
    seen = batch.column("seen")
    row, codes = np.repeat(into, np.diff(seen.offsets.to_numpy())), seen.flatten().to_numpy()
    return np.bincount(row * 2 * WIDTH + codes % (2 * WIDTH), codes // (2 * WIDTH), rows * 2 * WIDTH).reshape(-1, 2 * WIDTH)


def _class_counts(profiles: DataFrame) -> DataFrame:
    """How often each class has a neighbour of each class, from the neighbours of all words: class, slot and n."""

    def count(batches):
        total = np.zeros((WIDTH, 2 * WIDTH))
        for batch in batches:
            total += _neighbours(batch, batch.column("group").to_numpy(), WIDTH)
        own, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(slot), pa.array(total[own, slot].astype(np.int64))], names=["class", "slot", "n"])

    return profiles.select("group", "seen").mapInArrow(count, "class bigint, slot bigint, n bigint")


def _class_table(counts: DataFrame, documents_seen: int) -> np.ndarray:
    """How often each class follows another."""
    found = counts.groupBy("class", "slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((WIDTH, 2 * WIDTH))
    total[found.column("class").to_numpy(), found.column("slot").to_numpy()] = found.column("n").to_numpy()
    table, before = np.hsplit(total, 2)
    table[BOUNDARY] = before[:, BOUNDARY]
    table[BOUNDARY, BOUNDARY] = documents_seen - table[BOUNDARY].sum()
    return table


def _moved(profiles: DataFrame, table: np.ndarray) -> DataFrame:
    """Every word in the class that fits its neighbours best; its own counts do not speak for its present class."""
    log = lambda x: np.log(np.maximum(x, 0) + 0.5)
    both = np.hstack([table, table.T])
    sums = np.stack([table.sum(1), table.sum(0)])

    def assign(batches):
        for batch in batches:
            near, n, old = _neighbours(batch, np.arange(len(batch)), len(batch)), batch.column("n").to_numpy(), batch.column("group").to_numpy()
            fit = near @ log(both[:CLASSES]).T - n[:, None] * log(sums[:, :CLASSES]).sum(0)
            own = np.flatnonzero(old < CLASSES)
            group, mine = old[own], near[own]
            fit[own, group] = (mine * log(both[group] - mine)).sum(1) - n[own] * log(sums[:, group] - n[own]).sum(0)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(fit.argmax(1))], names=["word", "n", "group"])

    return profiles.select("word", "n", "group", "seen").mapInArrow(assign, "word bigint, n bigint, group bigint")


def _transitions(table: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Log probability of each class after another; ``unseen`` is the share of each class that is left to unseen words."""
    real = np.arange(WIDTH) != NONE
    following = (table.sum(0) + 1) * real
    following /= following.sum()
    chance = (table + TRANSITION_PRIOR * following) / (table.sum(1, keepdims=True) + TRANSITION_PRIOR)
    likely = following[:CLASSES] * unseen
    chance[NONE] = likely @ chance[:CLASSES] / likely.sum()
    chance[:, NONE] = chance[:, :CLASSES] @ unseen
    return np.log10(chance)


def train(documents: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``documents`` (text), and the counts and classes of the words that it does not hold itself."""
    counts = staged(_count_words(documents))
    band = F.floor(F.log2("n") * 8).cast("int")
    bands = sorted(counts.groupBy(band.alias("band")).agg(F.count(F.lit(1)), F.sum("n")).collect(), reverse=True)
    types, tokens, lowest, held = sum(b[1] for b in bands), sum(b[2] for b in bands), 1 << 30, 0
    for value, size, _ in bands:
        held += size
        if held > FREQUENT:
            break
        lowest = value
    frequent = counts.where(band >= lowest).orderBy("word").toArrow()
    words, n = frequent.column("word").to_numpy(), frequent.column("n").to_numpy()
    once, twice = (counts.where(F.col("n") == k).count() for k in (1, 2))
    discount = min(once / (once + 2 * twice), 0.9) if once else 0.5

    top = np.sort(np.argsort(-n, kind="stable")[:SEEDS])
    encoded = stored(_encoded(documents, words))
    bigrams = _bigrams(encoded, len(words), top)
    documents_seen = int(bigrams[-1].sum())
    group = np.full(len(words), NONE)
    group[top] = exchange(bigrams, CLASSES)[:-2]
    seeds = documents.sparkSession.createDataFrame(list(zip(words[top].tolist(), group[top].tolist())), "word bigint, group bigint")
    classes = staged(counts.join(F.broadcast(seeds), "word", "left").select("word", "n", F.coalesce("group", F.lit(NONE)).cast("bigint").alias("group")))
    others = stored(_beside_others(encoded, words)) if types > len(words) else None

    def beside(by_class: bool = False) -> DataFrame:
        """Neighbours of all words under the present classes."""
        found = _beside(encoded, words, group, by_class)
        if others is None:
            return found
        near = classes.where(band < lowest).select(F.col("word").alias("near"), "group")
        slot = (F.col("first") + F.col("group")).alias("slot")
        counted = others.join(near, "near").groupBy("word", slot).agg(F.count(F.lit(1)).alias("n"))
        return found.union(counted.select("word", F.array(F.col("n") * (2 * WIDTH) + F.col("slot")), F.lit(None).cast("bigint")))

    for _ in range(SWEEPS):
        seen = F.flatten(F.collect_list("seen")).alias("seen")
        profiles = stored(beside().groupBy("word").agg(seen).join(classes, "word"))
        classes = staged(_moved(profiles, _class_table(_class_counts(profiles), documents_seen)))
        group = classes.where(band >= lowest).orderBy("word").toArrow().column("group").to_numpy()
    # The last count needs no neighbours of single words: those that are held come counted by class.
    final = beside(by_class=True)
    if others is not None:
        final = final.join(classes.select("word", "group"), "word", "left").withColumn("class", F.coalesce("class", "group"))
    table = _class_table(_class_counts(final.select(F.col("class").alias("group"), "seen")), documents_seen)

    inside, own_types = np.zeros(WIDTH), np.zeros(WIDTH)
    for kind, size, total in classes.groupBy("group").agg(F.count(F.lit(1)), F.sum("n")).collect():
        own_types[kind], inside[kind] = size, total
    unseen = np.where(inside > 0, discount * own_types / np.maximum(inside, 1), 1.0)[:CLASSES]
    model = Model(words, n, group, _transitions(table, unseen), inside, tokens + documents_seen, types + (documents_seen > 0), documents_seen, discount)
    return model, classes.where(band < lowest)


def _partly_scored(documents: DataFrame, model: Model) -> DataFrame:
    """Sums over the boundary and the words that the model holds, and all other words with the classes before and after them."""

    def score(batches):
        size = len(model.words)
        group = np.append(model.group, WIDTH)  # one more class, for words not known here
        transition = np.pad(model.transition, (0, 1))
        emission = np.log10((model.counts - model.discount) / model.inside[model.group])
        base, emission = np.append(model.base(model.counts), 0), np.append(emission, 0)
        end = float(model.base(np.array(model.documents)))
        for batch in batches:
            for low, high, hashes, index in hashed_rows(batch.column("text")):
                hashes = hashes.view(np.int64)
                place = _places(model.words, hashes, size)
                line = _with_boundaries(group[place], index, BOUNDARY)
                steps = np.append(0, np.cumsum(transition[line[:-1], line[1:]]))
                rows = np.arange(high - low)
                total = lambda values: np.diff(np.append(0, np.cumsum(values))[index])
                others = place == size
                tail = np.append(0, np.cumsum(others))[index].astype(np.int32)
                at = np.flatnonzero(others)
                at += np.searchsorted(index, at, side="right")  # places in the line, which has boundaries too
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(low, high - low) for name in ("row", "doc_id", "held_out")),
                        pa.array(np.diff(index) + 1),
                        pa.array(total(~others) + int(model.documents > 0)),
                        pa.array(total(base[place]) + end),
                        pa.array(total(emission[place]) + steps[index[1:] + rows + 1] - steps[index[:-1] + rows]),
                        pa.ListArray.from_arrays(pa.array(tail), pa.array(hashes[others])),
                        pa.ListArray.from_arrays(pa.array(tail), pa.array(line[at - 1])),
                        pa.ListArray.from_arrays(pa.array(tail), pa.array(line[at + 1])),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others", "before", "after"],
                )

    return documents.select("row", "doc_id", "held_out", "text").mapInArrow(
        score,
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, others array<bigint>, before array<bigint>, after array<bigint>",
    )


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text) under a model of those where ``held_out`` is false.

    Returns per row: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (add-one unigram) and
    score (the class model), both log10 probabilities of the whole text.
    ``10 ** (-score / n_tokens)`` is the perplexity.  Words are runs of
    non-white-space bytes, A-Z lower-cased.  A null or empty text is one end
    token; a null ``held_out`` counts as false; repeated rows are each scored;
    extra columns are ignored.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    model, others = train(rows.where("not held_out"))
    partly = staged(_partly_scored(rows, model))
    count, kind = F.coalesce("n", F.lit(0)), F.coalesce("group", F.lit(NONE))
    # A step between two of these words counts at the second one.
    step = lambda first, second: F.get(F.lit(model.transition.ravel().tolist()), (first * WIDTH + second).cast("int"))
    previous = F.when(F.col("before") == WIDTH, F.lag("kind").over(Window.partitionBy("row").orderBy("pos"))).otherwise(F.col("before"))
    steps = step(previous, F.col("kind")) + F.when(F.col("after") == WIDTH, 0.0).otherwise(step(F.col("kind"), F.col("after")))
    emission = F.when(count > 0, F.log10((count - model.discount) / F.get(F.lit(model.inside.tolist()), F.col("kind").cast("int")))).otherwise(0.0)
    rest = (
        partly.select("row", F.posexplode(F.arrays_zip("others", "before", "after")).alias("pos", "at"))
        .select("row", "pos", F.col("at.others").alias("word"), "at.before", "at.after")
        .join(others, "word", "left")
        .withColumn("kind", kind)
        .withColumn("more", steps + emission)
        .groupBy("row")
        .agg(
            F.sum(F.log10((count + 1) / (model.tokens + model.types + 1))).alias("more_base"),
            F.sum("more").alias("more"),
            F.count("n").alias("more_known"),
        )
    )
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return partly.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        add("n_known", "more_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        add("base_score", "more_base"),
        add("score", "more"),
    )

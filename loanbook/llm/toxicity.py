"""Toxicity by a weighted pattern grammar over clauses.

Five small transducers read the word classes of a clause, each the output of
the one before: negation, reported speech, insult, threat and target.  Composed
into a single machine, they name a kind of match ("aimed insult", "reported
insult", ...), so an attack counts by how its clause uses it.  The kinds'
weights are learned from labelled documents, and so are attack words that the
built-in English list lacks, as beginnings that inflected and compound words share.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import staged

LABELLED_ROWS = 8_000

INSULTS = """
    ass asshole bastard bitch clown coward creep cretin crook cunt degenerate dickhead dirtbag disgusting douchebag
    dumb dumbass dunce fool freak garbage halfwit hideous hypocrite idiot idiotic imbecile jackass jerk liar loser
    lowlife lunatic maggot moron moronic motherfucker nitwit parasite pathetic pig prick psycho repulsive retard
    scum scumbag slut stupid subhuman trash twat ugly vermin whore wimp worthless
""".split()
THREATS = "beat burn crush destroy gut hang hunt hurt kill lynch murder rape shoot slaughter smash stab strangle".split()
TARGETS = "he her him people she them they this those u ur you your yours yourself".split()
NEGATIONS = "aint cannot isnt never no nobody not wasnt without".split()
REPORTS = "accused alleged called calling claimed quote quoted reported said saying says told wrote".split()
FUTURE = "gonna ll must shall should will wanna".split()

# Word classes: other, insult, threat, target, negation, report, future; words with a learned beginning are class 7.
CLASSES = {w: c for c, ws in enumerate((INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS, FUTURE), 1) for w in ws}
LEARNED = 7
KINDS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "learned insult")
# Weights before any label is seen: what a first match of each kind adds to the log-odds, then what each doubling adds.
# Labels may set them apart, as harmless words can share a learned beginning by chance, but seldom twice in a text.
FIRST = np.array([3.0, 4.0, 0.5, 0.5, 4.0, 2.0])
PRIOR = np.concatenate([FIRST, 0.6 * FIRST])

# A transducer maps (state, symbol) to (next state, output); what it does not list, it copies and keeps its state.
# Negation covers the attack that follows it within three words.
NEGATION = {(0, 4): (3, 4), **{(left, 0): (left - 1, 0) for left in (3, 2, 1)}, **{(left, 1): (0, "negated insult") for left in (3, 2, 1)}, **{(left, 2): (0, 0) for left in (3, 2, 1)}}
# After a verb of saying, insults are quoted and threats are news.
REPORTED = {(0, 5): (1, 5), (1, 1): (1, "reported insult"), (1, "negated insult"): (1, "reported insult"), (1, 2): (1, 0)}
INSULT = {(0, 1): (0, "insult"), (0, LEARNED): (0, "learned insult")}
# A violent verb threatens only if it is announced.
THREAT = {(0, 6): (1, 0), (0, 2): (0, 0), (1, 2): (1, "violence")}
# States: nobody named yet, somebody named, insult without a target, violence without a target.
TARGET = {
    (0, 3): (1, 0), (0, "insult"): (2, "insult"), (0, "violence"): (3, 0),
    (1, "insult"): (1, "aimed insult"), (1, "violence"): (3, 0),
    (2, 3): (1, "aimed insult"), (2, "violence"): (3, 0),
    (3, 3): (1, "threat"), (3, "violence"): (3, 0),
}


def compose(first: dict, second: dict) -> dict:
    """One transducer that feeds the output of ``first`` into ``second``; 0 is the start state of each."""
    count = lambda machine: 1 + max(max(state, after) for (state, _), (after, _) in machine.items())
    symbols = {symbol for _, symbol in (*first, *second)} | set(range(LEARNED + 1))
    size, out = count(second), {}
    for a in range(count(first)):
        for b in range(size):
            for symbol in symbols:
                next_a, middle = first.get((a, symbol), (a, symbol))
                next_b, result = second.get((b, middle), (b, middle))
                out[a * size + b, symbol] = (next_a * size + next_b, result)
    return out


GRAMMAR = reduce(compose, (NEGATION, REPORTED, INSULT, THREAT, TARGET))
_ENDS = ".!?;:\n"
_CLAUSE = re.compile(f"[^{_ENDS}]+")
_WORD = re.compile(r"[^\W_]+")


class Matcher:
    """Finds the clauses of a text that hold an attack word and counts their matches by kind.

    ``beginnings`` are learned attack words or what they begin with; ``dropped`` are built-in words to ignore.
    """

    def __init__(self, beginnings: list[str] = (), dropped: list[str] = ()):
        self.classes = {word: kind for word, kind in CLASSES.items() if word not in dropped}
        self.beginnings, self.lengths = set(beginnings), sorted({len(b) for b in beginnings})
        whole = "|".join(sorted(word for word, kind in self.classes.items() if kind in (1, 2)))
        begun = "".join("|" + re.escape(b) for b in sorted(beginnings))
        self.attack = re.compile(rf"\b(?:(?:{whole})\b{begun})")

    def word_class(self, word: str) -> int:
        known = self.classes.get(word)
        if known is None:
            return LEARNED if any(word[:n] in self.beginnings for n in self.lengths) else 0
        return known

    def __call__(self, text: str) -> list[int]:
        counts = [0] * len(KINDS)
        text, done = text.lower(), 0
        for hit in self.attack.finditer(text):
            if hit.start() < done:
                continue
            start = max(done, *(text.rfind(end, done, hit.start()) + 1 for end in _ENDS))
            done = _CLAUSE.match(text, hit.start()).end()
            state = 0
            for word in _WORD.findall(text, start, done):
                state, out = GRAMMAR[state, self.word_class(word)]
                if out in KINDS:
                    counts[KINDS.index(out)] += 1
        return counts


def _features(counts: np.ndarray) -> np.ndarray:
    return np.hstack([np.minimum(counts, 1.0), np.minimum(np.log2(np.maximum(counts, 1.0)), 3.0)])


def _fit(features: np.ndarray, labels: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic weights, the last one constant, held near their prior where labels say little."""
    x = np.hstack([features, np.ones((len(features), 1))])
    prior = np.append(PRIOR, -3.0)
    weights, ridge = prior.copy(), np.append(np.full(len(PRIOR), pull), 0.01)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights = weights + np.clip(step, -2, 2)
    return weights


def learned_attacks(labelled: DataFrame, least: int = 10, purity: float = 0.9, letters: int = 4) -> tuple[list[str], list[str]]:
    """Beginnings of attack words to add to the built-in ones, and built-in words to drop, as the labels have them.

    An added beginning has ``letters`` to 12 letters and stands in ``least``
    documents or more, almost only toxic ones; dropped words stand mostly in
    others.  A document counts once for a beginning, with its least context
    (the word before), and equal contexts count once, so copies of a text carry
    no more weight than one.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = (
        labelled.select("doc_id", "toxic", words.alias("words"))
        .select("doc_id", "toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("pair"))
        .select("doc_id", "toxic", "pair.word", "pair.before")
        .where("word is not null")
        .groupBy("doc_id", "toxic", "word")
        .agg(F.min("before").alias("before"))
    )

    def counted(found: DataFrame, part: str) -> DataFrame:
        return found.select("toxic", part, "before").distinct().groupBy(part).agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)

    built_in = F.col("word").isin(INSULTS + THREATS)
    begun = pairs.where(~built_in & (F.length("word") >= letters)).select(
        "doc_id", "toxic", "before", F.explode(F.expr(f"transform(sequence({letters}, least(length(word), 12)), n -> left(word, n))")).alias("beginning")
    )
    begun = counted(begun.groupBy("doc_id", "toxic", "beginning").agg(F.min("before").alias("before")), "beginning")
    added: list[str] = []
    for (beginning,) in begun.where(F.col("bad") >= purity * F.col("n")).select("beginning").orderBy("beginning").collect():
        # In this order a beginning directly follows those that it extends.
        if not added or not beginning.startswith(added[-1]):
            added.append(beginning)
    dropped = counted(pairs.where(built_in), "word").where(F.col("bad") < 0.5 * F.col("n"))
    return added, [word for (word,) in dropped.select("word").collect()]


def score_toxicity(documents: DataFrame, labelled: DataFrame, sample_rows: int = LABELLED_ROWS) -> DataFrame:
    """Score every text of ``documents`` after learning from ``labelled`` (doc_id, text, toxic 0 or 1).

    At most about ``sample_rows`` labelled rows, chosen by a hash of doc_id,
    set the weights; without any, the built-in weights hold.  Returns doc_id,
    score (0 to 1: chance of label 1) and the number of matches of each kind.
    Only texts enter a score.  Null and empty texts get the score of a text
    without matches; repeated rows are each scored; rows with a null label are
    not learned from; extra columns are ignored.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    share = min(1.0, sample_rows / max(1, labelled.select("doc_id").count()))
    sample = staged(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    attacks = learned_attacks(sample)
    fields = ", ".join(f"`{kind}` bigint" for kind in KINDS)

    def count(batches):
        match = Matcher(*attacks)
        for batch in batches:
            counts = np.array([match(text or "") for text in batch.column("text").to_pylist()], np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts.T)], names=[*batch.schema.names[:-1], *KINDS])

    known = sample.select("toxic", "text").mapInArrow(count, f"toxic int, {fields}").toPandas()
    weights = _fit(_features(known[list(KINDS)].to_numpy(float)), known["toxic"].to_numpy(float))
    odds = F.lit(float(weights[-1]))
    for kind, first, doubling in zip(KINDS, weights, weights[len(KINDS) :]):
        matches = F.col(f"`{kind}`")
        odds = odds + F.least(matches, F.lit(1)) * float(first) + F.least(F.log2(F.greatest(matches, F.lit(1))), F.lit(3.0)) * float(doubling)
    found = documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(count, f"doc_id bigint, {fields}")
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"), *(F.col(f"`{k}`").alias(k.replace(" ", "_") + "s") for k in KINDS))

"""Personal data in texts: strict patterns, and looser candidates that boosted trees accept or reject.

Strict patterns find mail addresses, IP addresses, payment cards and phone
numbers; what they find always counts.  Looser patterns propose further spans,
such as "ana at mail dot example" or a phone number without "+", often several
readings of one place.  Gradient-boosted trees weigh their format and the words
before them, and a threshold for each kind, set on findings that the trees
have not seen, selects what to redact.

The trees learn from the corpus' own strict findings, written in other ways:
some still name a person's number or address, others turn it into a date, a
version or a catalogue number.  How a finding was rewritten is its label.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import staged

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95

_LOCAL = "A-Za-z0-9._%+-"
# Possessive quantifiers keep long runs of letters or digits linear: a match can only begin where such a run does, or
# where the match before it ended.
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser readings.  Each pattern proposes spans of the kinds named with it.
_AT = r"(?:@|\x20?[(\[{]\x20?at\x20?[)\]}]\x20?|\x20at\x20)"
_DOT = r"(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?|\x20dot\x20)"
LOOSE = {
    "address": (rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++", ("email",)),
    "number": (r"(?<![\p{L}0-9_.,])[(]?[0-9](?:[\x20().,:/-]{0,2}[0-9])++", ("card", "phone")),
}

PERSONAL_CUES = r"(?i)\b(call|phone|tel|mobile|cell|fax|telefon|tél|teléfono|anruf|mail|e-?mail|correo|courriel|contact|write|card|visa|account|konto|carte|tarjeta)\b[^\p{L}0-9]{0,4}$"
OTHER_CUES = r"(?i)\b(version|v|order|isbn|page|section|chapter|no|nr|invoice|part|model|serial|ref|build|on|since|dated)\b[^\p{L}0-9]{0,4}$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of a strict pattern counts."""
    digits = _digits(value)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, reader: int, pattern: str, kinds: tuple[str, ...], strict: bool) -> Column:
    """All matches of a pattern, one entry for each kind it may be, with the characters passed since the match before."""
    places = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    entry = lambda kind: lambda at, i: F.struct(
        F.lit(kind).alias("kind"),
        F.lit(reader).alias("reader"),
        F.lit(strict).alias("strict"),
        i.alias("place"),
        at["value"].alias("value"),
        F.length(at["gap"]).alias("gap"),
        F.right(at["gap"], F.lit(24)).alias("before"),
    )
    # The text after the last match is a gap without a value.
    return F.concat(*[F.filter(F.transform(places, entry(kind)), lambda e: e["value"].isNotNull()) for kind in kinds])


def candidates(documents: DataFrame) -> DataFrame:
    """One row per document, and per strict match or looser reading if it has any.

    Columns: row (a number for each document), doc_id, kind, strict, start and
    end in characters, value and before (up to 24 characters); the last six
    are null for a document without matches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    readers = [(pattern, (kind,), True) for kind, pattern in STRICT.items()] + [(*loose, False) for loose in LOOSE.values()]
    found = [_matches(text, number, *reader) for number, reader in enumerate(readers)]
    matched = staged(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*found).alias("found")))
    passed = Window.partitionBy("row", "reader", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("value")).over(passed)
    each = matched.select("row", "doc_id", F.inline_outer("found")).repartition("row")
    return each.withColumn("end", end).select("row", "doc_id", "kind", "strict", (F.col("end") - F.length("value")).alias("start"), "end", "value", "before")


def _features() -> dict[str, Column]:
    value, digits = F.col("value"), _digits(F.col("value"))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda group: group != "")
    sizes = F.transform(groups, lambda group: F.length(group))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return {
        "kind_number": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double"),
        "length": F.length(value).cast("double"),
        "digits": F.length(digits).cast("double"),
        "groups": F.size(groups).cast("double"),
        "longest": F.coalesce(F.array_max(sizes), F.lit(0)).cast("double"),
        "shortest": F.coalesce(F.array_min(sizes), F.lit(0)).cast("double"),
        "last": F.coalesce(F.try_element_at(sizes, F.lit(-1)), F.lit(0)).cast("double"),
        "checksum": flag(F.call_function("luhn_check", digits)),
        "brackets": flag(value.rlike("[(]")),
        "at_sign": flag(value.contains("@")),
        "spelled": flag(value.rlike(r"[\x20)\]}]dot[\x20(\[{]|[(\[{]")),
        "date_marks": flag(value.rlike("[/:,]")),
        "stops": (F.length(value) - F.length(F.replace(value, F.lit("."), F.lit("")))).cast("double"),
        "year": flag(digits.rlike("^(19|20)[0-9]{2}(0[1-9]|1[0-2])")),
        "book": flag(digits.rlike("^97[89]")),
        "leading_zeros": flag(digits.startswith("00")),
        "personal_cue": flag(F.col("before").rlike(PERSONAL_CUES)),
        "other_cue": flag(F.col("before").rlike(OTHER_CUES)),
    }


def rewritten(findings: DataFrame) -> DataFrame:
    """Training rows made from strict findings: kind, value, before and label (1: still personal data).

    Each finding is written in several ways that keep it and several that make
    something else of its digits or letters.  Half of them get a fitting cue
    word before them, the others keep the words of their document.
    """
    digits = _digits(F.col("value"))
    part = lambda start, n: F.substring(digits, start, n)
    spelled = lambda at, dot: F.replace(F.replace(F.col("value"), F.lit("@"), F.lit(at)), F.lit("."), F.lit(dot))
    join = lambda mark, *parts: F.concat_ws(mark, *parts)
    local = part(2, 10)
    mistyped = F.concat(part(1, 5), (part(6, 1).cast("int") + 3) % 10, part(7, 13))
    fours = F.array_join(F.regexp_extract_all(digits, F.lit("[0-9]{1,4}"), F.lit(0)), " ")
    ways = {
        ("email", "email", 1): [spelled(" at ", " dot "), spelled(" (at) ", " (dot) "), spelled("[at]", "[dot]"), spelled("(at)", "."), F.concat(F.lit("é"), F.col("value")), F.regexp_replace(spelled(" at ", " dot "), "[0-9]", "")],
        ("email", "email", 0): [F.regexp_replace(spelled(" at ", "."), "[0-9]|mail", ""), F.regexp_replace(F.regexp_extract("value", "^[A-Za-z]+", 0), "$", " at home.Then")],
        ("phone", "phone", 1): [
            F.concat(F.lit("("), part(2, 3), F.lit(") "), part(5, 3), F.lit("-"), part(8, 4)),
            join("-", part(2, 3), part(5, 3), part(8, 4)),
            join(".", part(2, 3), part(5, 3), part(8, 4)),
            join(" ", F.concat(F.lit("00"), part(1, 1)), part(2, 3), part(5, 3), part(8, 4)),
            join(" ", part(2, 4), part(6, 6)),
        ],
        ("phone", "phone", 0): [
            join("-", F.concat(F.lit("20"), part(2, 2)), F.lit("11"), F.lit("23")),
            join(" ", join("-", F.lit("2024"), F.lit("05"), F.lit("17")), join(":", F.lit("10"), part(2, 2), part(4, 2))),
            join(".", part(2, 1), part(3, 2), part(5, 1)),
            join("-", F.lit("978"), part(2, 1), part(3, 4), part(7, 4), part(11, 1)),
            join("/", part(2, 2), part(4, 2), part(6, 4)),
            join(",", part(2, 3), part(5, 3), part(8, 3)),
            join(".", part(2, 3), part(5, 2), part(7, 3), part(9, 2)),
            local,
            part(2, 6),
        ],
        ("card", "card", 1): [digits, mistyped, fours, F.replace(fours, F.lit(" "), F.lit("-"))],
        ("card", "card", 0): [
            F.concat(F.lit("978"), part(1, 10)),
            F.concat(F.lit("20240517"), part(1, 6)),
            part(1, 9),
            part(1, 11),
            join(".", part(1, 3), part(4, 12)),
            F.concat(digits, digits),
            join(" ", part(1, 2), part(3, 7), part(10, 3)),
        ],
        # Either kind of number is a poor reading of the other.
        ("phone", "card", 0): [join("-", part(2, 3), part(5, 3), part(8, 4)), F.concat(F.lit("00"), digits)],
        ("card", "phone", 0): [digits, fours],
    }
    rows = [
        F.when(F.col("kind") == source, F.transform(F.array(*values), lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.lit(label).alias("label"))))
        for (source, kind, label), values in ways.items()
    ]
    made = F.flatten(F.filter(F.array(*rows), lambda row: row.isNotNull()))
    draw = F.pmod(F.xxhash64("value", "before", "label"), F.lit(12))
    personal = F.element_at(F.array(*map(F.lit, ("call ", "phone: ", "tel. ", "contact ", "mail ", "account "))), (draw + 1).cast("int"))
    other = F.element_at(F.array(*map(F.lit, ("version ", "order ", "isbn ", "page ", "ref. ", "on "))), (draw + 1).cast("int"))
    cue = F.when(draw >= 6, F.col("before")).when(F.col("label") == 1, personal).otherwise(other)
    return findings.select("before", F.inline(made)).select("kind", "value", cue.alias("before"), F.col("label").cast("double"))


class Reviewer:
    """Boosted trees over format and context, with the least score at which each kind is accepted."""

    def __init__(self, examples: DataFrame, precision: float = PRECISION):
        """Learn from ``examples`` (kind, value, before, label); a quarter of their values sets the thresholds."""
        self.assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
        unseen = F.pmod(F.xxhash64(_digits(F.col("value")), F.length("value")), F.lit(4)) == 0
        rows = staged(self._described(examples).select("kind", "label", "features", unseen.alias("unseen")))
        self.trees, self.thresholds = None, {}
        if rows.where("not unseen").select("label").distinct().count() == 2:
            self.trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5, labelCol="label").fit(rows.where("not unseen"))
            self.thresholds = self._calibrated(rows.where("unseen"), precision)

    def _described(self, found: DataFrame) -> DataFrame:
        return self.assembler.transform(found.withColumns(_features()))

    def _scored(self, described: DataFrame) -> DataFrame:
        return self.trees.transform(described).withColumn("score", vector_to_array("probability")[1])

    def _calibrated(self, unseen: DataFrame, precision: float) -> dict[str, float]:
        """For each kind the least score, 0.5 or more, from which on at least ``precision`` of the unseen examples are personal data."""
        # Scores are counted by thousandths, so that the running share needs few rows however many examples there are.
        counted = (
            self._scored(unseen)
            .groupBy("kind", (F.floor(F.col("score") * 1000) / 1000).alias("score"))
            .agg(F.sum("label").alias("personal"), F.count(F.lit(1)).alias("all"))
        )
        from_here = Window.partitionBy("kind").orderBy(F.desc("score"))
        right = counted.select("kind", "score", (F.sum("personal").over(from_here) / F.sum("all").over(from_here)).alias("right"))
        return dict(right.where((F.col("right") >= precision) & (F.col("score") >= 0.5)).groupBy("kind").agg(F.min("score")).collect())

    def review(self, found: DataFrame) -> DataFrame:
        """Add score and accepted; strict findings have score 1, and without trees nothing else is accepted."""
        if self.trees is None:
            return found.withColumn("score", F.col("strict").cast("double")).withColumn("accepted", F.col("strict"))
        least = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            least = F.when(F.col("kind") == kind, threshold).otherwise(least)
        value = F.coalesce("value", F.lit(""))
        scored = self._scored(self._described(found.withColumns({"value": value, "kind": F.coalesce("kind", F.lit(""))})))
        score = F.when(F.col("strict"), 1.0).otherwise(F.col("score"))
        return scored.select(*found.columns, score.alias("score"), (F.col("strict") | (score >= least)).alias("accepted"))


def find_personal_data(documents: DataFrame, precision: float = PRECISION) -> DataFrame:
    """One row per document with its spans of personal data.

    Returns doc_id, row (a number for each document) and spans, an array of
    kind, start, end (in characters, end exclusive), strict and score, in the
    order of ``KINDS`` and then of start.  Spans of different kinds may overlap; a looser
    span never overlaps a strict one, nor has it two kinds.  All strict findings
    train the trees; those that repeat with their context count once.
    Null and empty texts have no spans, repeated rows are each read, and other
    columns are ignored.
    """
    read = candidates(documents)
    holds = F.lit(False)
    for kind in STRICT:
        holds = F.when(F.col("kind") == kind, _holds(kind, F.col("value"))).otherwise(holds)
    number = F.length(_digits(F.col("value"))).between(7, 19) | (F.col("kind") == "email")
    found = staged(read.withColumn("real", F.when(F.col("strict"), holds).otherwise(number)))
    strict = found.where("strict and real").select("kind", "value", "before").distinct()
    reviewer = Reviewer(rewritten(strict), precision)
    # A looser reading gives way to a strict finding that it overlaps, and to a better reading of the same place.
    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("row").orderBy("start").rangeBetween(*up_to_here)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(*up_to_here)
    certain = lambda column: F.when(F.col("strict") & F.col("real"), F.col(column))
    covered = (F.max(certain("end")).over(before) > F.col("start")) | (F.min(certain("start")).over(after) < F.col("end"))
    best = F.row_number().over(Window.partitionBy("row", "strict", "start", "end").orderBy(F.desc("accepted"), F.desc("score"), "kind"))
    free = F.col("strict") | (~F.coalesce(F.col("covered"), F.lit(False)) & (F.col("best") == 1))
    kept = F.col("real") & F.col("accepted") & free
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind", "strict", "score")
    return (
        reviewer.review(found.withColumn("covered", covered))
        .withColumn("best", best)
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(kept, span))).alias("spans"))
        .select("doc_id", "row", F.transform("spans", lambda s: s.dropFields("order")).alias("spans"))
    )

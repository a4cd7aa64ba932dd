"""Secret scan: a broad pattern finds candidates, a random forest removes the false positives.

Features of a candidate are its length, the changes between character classes,
how much of it common words cover, the path it comes from and the words around
it.  The forest learns from labelled findings.  Everything runs as DataFrame
operations and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import if_small, staged

LABELLED_ROWS = 5_000

CREDENTIAL = r"(token|secret.?key|secret|passwd|password|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
ASSIGNED = r"(?i)" + CREDENTIAL + r"[^A-Za-z0-9]{0,16}$"
_NAMED = rf"(?<=(?i:{CREDENTIAL})[^A-Za-z0-9]{{0,16}})"
# What may be a secret: after a credential's name a quoted text or any word of 6 characters and more; elsewhere a whole
# run of 16 key characters and more with a digit among them, where "=" only pads the end.
CANDIDATE = "|".join(
    (
        rf"""(?<=[=:]\s{{0,4}}")(?=[^"\r\n]{{6}}){_NAMED}[^"\r\n]++(?=")""",
        rf"""(?<=[=:]\s{{0,4}}')(?=[^'\r\n]{{6}}){_NAMED}[^'\r\n]++(?=')""",
        rf"""(?<=[\s=:"'`(>])(?=[^\s"'`<>&,;=:(][^\s"'`<>&,;]{{5}}){_NAMED}[^\s"'`<>&,;]++""",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?",
    )
)
# Calls, look-ups and placeholders, which stand where a secret would.
CODE = r"^([A-Za-z_][A-Za-z0-9_]*([.][A-Za-z_][A-Za-z0-9_]*)*[(\[]|[A-Za-z_]+([.][A-Za-z_]+)+$|[$%]?[{(]|\[)"
COMMON_WORDS = (
    "access account admin backup build cache client code common config content data date default demo dummy example "
    "field file fixture group image index item json language license local main message model module name number order "
    "page path placeholder project public request response sample schema server service size source static string style "
    "system table test text time title type update user value version view your"
).split()
TEST_PATH = r"(?i)(test|spec|example|sample|fixture|demo|docs?)([/_.-]|$)"


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate of every text, with the words around it: doc_id, value, before, after and source.

    ``text_id`` and place, its number among the candidates of its text, say where it stands (see ``redact``).
    """
    source = F.col("source").cast("string") if "source" in documents.columns else F.lit("")
    pattern = F.lit(CANDIDATE)
    found = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", source.alias("source"), F.xxhash64("text").alias("text_id"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("gaps")
    )
    # Up to 200 characters on either side, of which four words before and one after are kept.
    around = """transform(values, (value, i) -> struct(
        value,
        right(concat(coalesce(get(gaps, i - 1), ''), coalesce(get(values, i - 1), ''), gaps[i]), 200) as before,
        left(concat(gaps[i + 1], coalesce(get(values, i + 1), '')), 200) as after))"""
    return found.select("doc_id", "source", "text_id", F.posexplode(F.expr(around)).alias("place", "at")).select(
        "doc_id",
        "source",
        "text_id",
        "place",
        "at.value",
        F.substring_index(F.regexp_replace("at.before", r"\s+", " "), " ", -5).alias("before"),
        F.coalesce(F.get(F.split("at.after", r"\s+"), F.lit(1)), F.lit("")).alias("after"),
    )


def _features() -> dict[str, Column]:
    value = F.col("value")
    length = F.length(value).cast("double")
    shape = value
    for letters, one in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[+/_=-]+", "-")):
        shape = F.regexp_replace(shape, letters, one)
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), ""))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return {
        "length": F.least(length, F.lit(256.0)),
        "transitions": (F.length(shape) - 1) / length,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "variety": F.size(F.array_distinct(F.split(F.substring(value, 1, 256), ""))).cast("double"),
        "covered": 1 - uncovered / length,
        "test_path": flag(F.col("source").rlike(TEST_PATH)),
        "credential_before": flag(F.col("before").rlike("(?i)" + CREDENTIAL)),
        "named": flag(F.col("before").rlike(ASSIGNED)),
        "code": flag(value.rlike(CODE)),
        "assigned": flag(F.col("before").rlike(r"[=:][^A-Za-z0-9]*$")),
        "word_after": flag(F.col("after").rlike(r"^[a-z]+[,.]?$")),
    }


def reviewed(found: DataFrame) -> DataFrame:
    """Label findings by a reviewer's rule: a varied value, free of common words and code, after a credential's name.

    Without a digit, it must be assigned by "=" or ":", as prose has words after "secret" or "token" too.
    """
    f = _features()
    real = (f["named"] == 1) & (f["variety"] >= 8) & (f["covered"] < 0.3) & (f["test_path"] == 0)
    real &= (f["code"] == 0) & ((f["digits"] > 0) | (f["assigned"] == 1))
    return found.withColumn("label", real.cast("double"))


def score_secrets(found: DataFrame, labelled: DataFrame, sample_rows: int = LABELLED_ROWS, threshold: float = 0.5) -> DataFrame:
    """Add probability and is_secret to the candidates ``found``, after learning from ``labelled`` (the same columns and label 0 or 1).

    At most about ``sample_rows`` labelled findings, chosen by a hash, train
    the forest.  If they all have one label, every candidate gets that label;
    without any, every candidate counts as a secret.
    """
    names = list(_features())
    labelled = labelled.where("label is not null")
    kinds = dict(labelled.groupBy("label").count().collect())
    if len(kinds) < 2:
        certain = float(next(iter(kinds), 1.0))
        return found.withColumn("probability", F.lit(certain)).withColumn("is_secret", F.lit(certain >= threshold))
    # Each label gives up to half of the sample, so a rare one is not lost in it.
    share = F.when(F.lit(False), 0)
    for kind, n in kinds.items():
        share = share.when(F.col("label") == kind, int(1_000_000 * min(1.0, sample_rows / 2 / n)))
    sample = staged(labelled.where(F.pmod(F.xxhash64("value", "doc_id"), F.lit(1_000_000)) < share).select("label", *(c.alias(n) for n, c in _features().items())))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=7, labelCol="label").fit(assembler.transform(sample))
    scored = forest.transform(assembler.transform(found.withColumns({n: c for n, c in _features().items()})))
    chance = vector_to_array("probability")[1]
    return scored.withColumn("probability", chance).select(*found.columns, "probability", (F.col("probability") >= threshold).alias("is_secret"))


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Candidates in every text of ``documents`` (doc_id, text and, if there, source), scored.

    Returns doc_id, source, text_id, place, value, before, after, probability
    and is_secret, one row per occurrence.  Without ``labelled`` findings the documents' own,
    labelled by ``reviewed``, are learned from.  Null and empty texts have
    none; repeated rows give repeated findings; other columns are ignored.
    """
    found = staged(candidates(documents))
    return score_secrets(found, reviewed(found) if labelled is None else labelled)


def redact(documents: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with ``mark`` in the place of each secret among ``findings`` (see ``find_secrets``).

    Only the places found change; the same characters elsewhere stay.  All
    rows and columns are kept, and repeated rows are each redacted.
    """
    places = staged(findings.where("is_secret").groupBy(F.col("doc_id").alias("owner"), F.col("text_id").alias("owner_text")).agg(F.collect_set("place").alias("places")))
    side = if_small(places)
    text, found = documents["text"], side["places"]
    pieces = F.arrays_zip(F.split(text, CANDIDATE, -1).alias("gap"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("value"))
    kept = lambda piece, i: F.concat(piece["gap"], F.when(F.array_contains(found, i), mark).otherwise(F.coalesce(piece["value"], F.lit(""))))
    cleaned = F.when(found.isNull(), text).otherwise(F.array_join(F.transform(pieces, kept), ""))
    joined = documents.join(side, documents["doc_id"].eqNullSafe(side["owner"]) & (F.xxhash64(text) == side["owner_text"]), "left")
    return joined.select(*(cleaned.alias("text") if name == "text" else documents[name] for name in documents.columns))

"""Validation of incoming batches before they are appended to the raw layer.

A batch is loaded as one unit, so every rule is checked over the whole batch
first.  Keys are checked three ways - NULL, repeated inside the batch, and
already loaded - and values must fit their declared column types: money must
fit ``decimal(10,2)`` after rounding to the cent, rates ``decimal(5,2)`` and
strings their declared lengths in Unicode code points.

Repeated keys are found with a grouped count joined back on the key; keys
holding a large share of the batch are salted so they spread over many tasks.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanbook.functions.skew import salted_join
from loanbook.sources.schemas import DECIMAL_COLUMNS, RAW_KEYS, RAW_SCHEMAS, STRING_LIMITS


def _fits(col: F.Column, dtype: DecimalType) -> F.Column:
    limit = 10 ** (dtype.precision - dtype.scale)
    return F.abs(F.round(col, dtype.scale)) < F.lit(limit)


def rule_flags(batch: DataFrame, table: str, existing: DataFrame | None) -> DataFrame:
    """The batch with one boolean column per rule (``_rule_<name>``), True when the row breaks it."""
    key = RAW_KEYS[table]
    repeats = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(key, F.lit(True).alias("_rule_repeated_key"))
    )
    out = salted_join(batch, repeats, key, "left").withColumn(
        "_rule_repeated_key", F.coalesce(F.col("_rule_repeated_key"), F.lit(False))
    )
    out = out.withColumn("_rule_null_key", F.col(key).isNull())
    if existing is not None:
        # Only the batch's own keys are looked up in the (much larger) loaded table.
        batch_keys = batch.where(F.col(key).isNotNull()).select(key).distinct()
        loaded = (
            existing.select(key)
            .join(batch_keys, key, "left_semi")
            .distinct()
            .withColumn("_rule_existing_key", F.lit(True))
        )
        out = salted_join(out, loaded, key, "left").withColumn(
            "_rule_existing_key", F.coalesce(F.col("_rule_existing_key"), F.lit(False))
        )
    else:
        out = out.withColumn("_rule_existing_key", F.lit(False))
    return out.withColumns({f"_rule_{name}": broken for name, broken in value_rules(table).items()})


def value_rules(table: str) -> dict[str, Column]:
    """For each rule about a single value, whether the row breaks it; NULL breaks none."""
    rules = {}
    for column, dtype in DECIMAL_COLUMNS[table].items():
        name = "amount_overflow" if column == "amount_paid" else f"{column}_overflow"
        rules[name] = F.coalesce(~_fits(F.col(column), dtype), F.lit(False))
    for column, limit in STRING_LIMITS[table].items():
        rules[f"{column}_too_long"] = F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))
    return rules


def rule_names(table: str) -> list[str]:
    return ["null_key", "repeated_key", "existing_key", *value_rules(table)]


def batch_passes(batch: DataFrame, table: str, existing: DataFrame | None) -> tuple[int, bool]:
    """(rows in the batch, whether it breaks no rule): a grouped count of its keys, then a look-up of them in ``existing``.

    ``existing`` is only read if the batch itself is sound.
    """
    key = RAW_KEYS[table]
    broken = functools.reduce(Column.__or__, value_rules(table).values(), F.col(key).isNull())
    keys = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max(broken).alias("broken"))
    seen = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.max(F.col("broken") | (F.col("n") > 1)).alias("bad")).first()
    if seen["bad"] or existing is None:
        return int(seen["rows"]), not seen["bad"]
    return int(seen["rows"]), existing.select(key).join(batch.select(key), key, "left_semi").isEmpty()


def violations(batch: DataFrame, table: str, existing: DataFrame | None, keep: list[str]) -> DataFrame:
    """One row per batch row and broken rule, carrying the ``keep`` columns and the rule name."""
    flagged = rule_flags(batch, table, existing)
    rules = rule_names(table)
    broken = F.filter(
        F.array(*[F.when(F.col(f"_rule_{r}"), F.lit(r)) for r in rules]), lambda x: x.isNotNull()
    )
    return flagged.select(*keep, F.explode(broken).alias("rule"))


def repayment_batch_violations(batch: DataFrame, repayments: DataFrame) -> DataFrame:
    """Every rule the incoming repayment batch breaks: bad keys and amounts that do not fit money."""
    return violations(batch, "repayments", repayments, ["repayment_id", "loan_id", "received_at"])


def customer_batch_violations(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Every rule the incoming registrations break: bad keys and values too long for their columns."""
    return violations(batch, "customers", customers, ["customer_id", "received_at"])


def conform(batch: DataFrame, table: str) -> DataFrame:
    """Cast a validated batch to the raw schema (money rounded to the cent), dropping extra columns."""
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DecimalType):
            c = F.round(c, field.dataType.scale)
        cols.append(c.cast(field.dataType).alias(field.name))
    return batch.select(*cols)

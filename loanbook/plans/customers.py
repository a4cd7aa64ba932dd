"""Keeping the customers' history up to date as registrations come in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from loanbook.operators.registrations import customer_versions, judge_registrations
from loanbook.sources.warehouse import Warehouse, signature


def apply_registrations(wh: Warehouse, customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a feed into ``core.customer_history`` and return the history.

    Every registration that ever arrived is kept in ``raw.registrations``, and
    the history follows from those and ``customers`` alone.  So the same feed
    applied again adds nothing, and one that arrives late finds its place.
    What cannot be applied stands in ``core.registration_quarantine`` with its reason.
    """
    wh.add(feed, "raw", "registrations", f"feed-{signature([feed]) or uuid.uuid4().hex}", key="customer_id")
    judged = judge_registrations(wh.read("raw", "registrations"))
    wh.replace(judged.where("reason is not null"), "core", "registration_quarantine")
    wh.replace(customer_versions(customers, judged.where("reason is null")), "core", "customer_history")
    return wh.read("core", "customer_history")

"""Alert identifiers.

By default every alert gets a random UUID, distinct across the run. A repeatable digest
of rule, transaction, user and window start is offered for replays and comparisons;
repeated inputs then share an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_alert_id() -> Column:
    return F.expr("uuid()")


def alert_digest(rule_name: Column, transaction_id: Column, user_id: Column, window_start: Column) -> Column:
    """Hex MD5 over the alert's identity; nulls are encoded so they differ from empty strings."""
    parts = [
        rule_name,
        transaction_id,
        user_id,
        F.unix_micros(window_start).cast("string"),
    ]
    tagged = [F.coalesce(F.concat(F.lit("v:"), p), F.lit("n")) for p in parts]
    return F.md5(F.concat_ws("|", *tagged))

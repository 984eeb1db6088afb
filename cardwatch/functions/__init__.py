"""Column expressions shared by the operators: null-safe predicates, time and identifiers."""

from cardwatch.functions.predicates import exceeds, null_safe_in
from cardwatch.functions.time import epoch_micros, utc_date
from cardwatch.functions.ids import alert_digest, random_alert_id

__all__ = [
    "exceeds",
    "null_safe_in",
    "epoch_micros",
    "utc_date",
    "alert_digest",
    "random_alert_id",
]

"""Cleaning and recoding text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opportunity stages in pipeline order, with the labels reports use for them.
STAGE_LABELS = {
    "0 Identify": "IDENTIFY",
    "1 Qualify": "QUALIFY",
    "2 Solve": "SOLVE",
    "3 Propose": "PROPOSE",
    "4 Negotiate": "NEGOTIATE",
    "5 Closed Lost": "CLOSED_LOST",
    "5 Closed Won": "CLOSED_WON",
    "5 Closed Disqualified": "CLOSED_DISQUALIFIED",
}
UNKNOWN_STAGE_LABEL = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_c(col))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def clean_code(col: Column | str) -> Column:
    """Milestone code with thousands commas removed (``10,301,130`` -> ``10301130``)."""
    return F.translate(_c(col), ",", "")


def contract_status(col: Column | str) -> Column:
    """``Creation`` when the text mentions ``Associated``, else its last word."""
    c = _c(col)
    return F.when(c.contains("Associated"), F.lit("Creation")).otherwise(F.substring_index(c, " ", -1))


def stage_label(col: Column | str, labels: dict[str, str] | None = None, default: str = UNKNOWN_STAGE_LABEL) -> Column:
    """Recode a stage name to its report label; unknown or NULL stages get ``default``."""
    mapping = labels or STAGE_LABELS
    expr = F.lit(default)
    for stage, label in reversed(list(mapping.items())):
        expr = F.when(_c(col) == stage, F.lit(label)).otherwise(expr)
    return expr

"""Column expressions over touch paths: strings of steps joined by ``" > "``.

Paths are handled as native Spark arrays (``split``, ``filter``, ``slice``,
``transform``), never as per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " > "
# Label of a path whose tracking is missing; also the name of its passthrough bucket.
MISSING_LABEL = "Missing from tracking"
# Substring that marks a path as missing tracking (case-sensitive).
MISSING_MARK = "Missing from"
DIRECT = "Direct"
# Substring removed from cleaned paths before modelling.
DIRECT_STEP = "Direct > "
START_STATE = "start"
CONVERSION_STATE = "(conversion)"
NULL_STATE = "(null)"


def fill_missing(path: Column, extra_labels: tuple[str, ...] = ()) -> Column:
    """NULL, empty (and any of ``extra_labels``) paths become the missing label."""
    cond = path.isNull() | (path == "")
    for lab in extra_labels:
        cond = cond | (path == lab)
    return F.when(cond, F.lit(MISSING_LABEL)).otherwise(path)


def steps(path: Column) -> Column:
    """Split a path on exactly ``" > "``, keeping empty steps."""
    return F.split(path, SEPARATOR, -1)


def trimmed_steps(path: Column) -> Column:
    """Steps with surrounding spaces trimmed, as the channel models read them."""
    return F.transform(steps(path), lambda s: F.trim(s))


def is_direct_only(step_arr: Column) -> Column:
    """True when the set of steps is exactly {Direct}."""
    d = F.array_distinct(step_arr)
    return (F.size(d) == 1) & (F.element_at(d, 1) == F.lit(DIRECT))


def trim_trailing_direct(step_arr: Column) -> Column:
    """Steps through the last step that is not ``Direct``.

    ``array_position`` over the reversed not-Direct mask gives the distance of
    the last non-Direct step from the end (1 = already last). Callers keep
    direct-only paths unchanged, so a position of 0 does not occur there.
    """
    n = F.size(step_arr)
    from_end = F.array_position(
        F.reverse(F.transform(step_arr, lambda s: s != F.lit(DIRECT))), True)
    keep = n - from_end + 1
    return F.when(from_end > 0, F.slice(step_arr, F.lit(1), keep)).otherwise(step_arr)

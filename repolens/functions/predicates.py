"""Flag tests, time bounds and seeded hashing as Spark column expressions.

All of these stay inside whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_clear(column: str | Column) -> Column:
    """True when a 0/1 flag is known and not 1; a NULL flag counts as set.

    This is SQL's ``flag <> 1`` in a WHERE clause, made explicit so that it
    keeps the same meaning inside OR and CASE expressions.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c != 1, F.lit(False))


def flag_not_set(column: str | Column) -> Column:
    """True unless the flag is exactly 1; a NULL flag passes."""
    c = F.col(column) if isinstance(column, str) else column
    return ~c.eqNullSafe(1)


def real_user(prefix: str = "") -> Column:
    """A person or organization account that is neither fake nor deleted."""
    return flag_clear(f"{prefix}fake") & flag_clear(f"{prefix}deleted")


def live_project(prefix: str = "") -> Column:
    """A repository whose deleted flag is known and not 1."""
    return flag_clear(f"{prefix}deleted")


def minus_months(moment: datetime, months: int) -> datetime:
    """Calendar subtraction of whole months, clamping the day to the month's end."""
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def ts_literal(moment: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def seeded_hash(seed: int, *columns: str | Column) -> Column:
    """A 32-bit non-negative integer that depends only on the seed and the values.

    ``md5('<seed>:<v1>:<v2>...')`` read as eight hex digits. Unlike ``rand()``
    it does not depend on partitioning or task order, so a rerun, a retried
    task or another cluster layout draws the same value for the same row.
    """
    parts = [F.lit(str(seed))] + [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\\N"))
        for c in columns
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int, *columns: str | Column) -> Column:
    """A draw in [0, 1) derived from :func:`seeded_hash`."""
    return seeded_hash(seed, *columns) / F.lit(float(2**32))

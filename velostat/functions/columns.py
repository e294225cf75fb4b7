"""Column expressions shared by the plans; all of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_day(fetched_at: str | Column = "fetched_at") -> Column:
    """The load day of a poll: the calendar date of its wall-clock time."""
    return F.to_date(_col(fetched_at))


def reading_instant(text: str | Column) -> Column:
    """An ISO 8601 reading time with its UTC offset applied, as an instant.

    Unparseable text gives NULL rather than failing the job.
    """
    return _col(text).try_cast("timestamp")


def reading_day(text: str | Column) -> Column:
    """The date written in the first ten characters, ignoring any offset.

    ``2024-12-03T23:30:00-02:00`` stays on the 3rd.
    """
    return F.substring(_col(text), 1, 10).try_cast("date")


def station_key(prefix: str, code: str | Column) -> Column:
    """Feed-qualified station id; NULL when the code is NULL."""
    return F.concat(F.lit(prefix), _col(code))


def is_zero_code(code: str | Column) -> Column:
    """True when a commune code reads as the integer 0 (``'0'``, ``'00000'``).

    Codes with letters such as ``2A004`` are not zero.
    """
    return F.coalesce(_col(code).try_cast("int") == F.lit(0), F.lit(False))


def valid_city_code(code: str | Column) -> Column:
    """A code that may reach the fact: present and not numerically zero."""
    return _col(code).isNotNull() & ~is_zero_code(code)


def strict_bigint(text: str | Column) -> Column:
    """A bigint from text holding only an integer (``"12"``, ``"-3"``), else NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def descending_nulls_last(cols: Iterable[str | Column]) -> Column:
    """A sort key whose greatest value is the wanted row.

    Each column contributes a presence flag before its value, so that under
    ``max`` a present value beats NULL, then the greater value wins.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        col = _col(c)
        parts.append(col.isNotNull().alias(f"p{i}"))
        parts.append(col.alias(f"v{i}"))
    return F.struct(*parts)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c

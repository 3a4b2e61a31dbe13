"""Day counts and Monday-to-Sunday weeks, always relative to an explicit date rather than the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, datediff, floor, lit

MAX_WEEKS = 52


def days_until_expiry(as_of: date | Column) -> Column:
    """Return the days from `as_of` to the product's `expiry_date`: 0 on that date, negative after it."""
    return datediff("expiry_date", lit(as_of))


def is_live(as_of: date) -> Column:
    """Check whether the product expires after `as_of`. The predicate can be pushed down to the Parquet scan."""
    return col("expiry_date") > lit(as_of)


def is_expired(as_of: date) -> Column:
    """Check whether the product expired before `as_of`. On its expiry date it is neither live nor expired."""
    return col("expiry_date") < lit(as_of)


def count_days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from `start_date` to `end_date`, inclusive."""
    return datediff(end_date, start_date) + 1


@dataclass(frozen=True)
class TrailingWeeks:
    """A trailing window of `count` weeks. Week 1 contains `as_of`, and older weeks have higher numbers."""

    as_of: date
    count: int

    def __post_init__(self) -> None:
        if not 1 <= self.count <= MAX_WEEKS:
            raise ValueError(
                f"the number of weeks must be 1 to {MAX_WEEKS}, not {self.count}"
            )

    @property
    def last_day(self) -> date:
        """The Sunday of week 1."""
        return self.as_of + timedelta(days=6 - self.as_of.weekday())

    @property
    def first_day(self) -> date:
        """The Monday of the oldest week."""
        return self.last_day - timedelta(days=7 * self.count - 1)

    def contain(self, date_col: str) -> Column:
        """Check whether a date column falls within the window."""
        return col(date_col).between(lit(self.first_day), lit(self.last_day))

    def number_of(self, date_col: str) -> Column:
        """Return the week number of a date column. Dates outside the window fall outside the range 1 to `count`."""
        return (floor(datediff(lit(self.last_day), date_col) / 7) + 1).cast("int")

    def labels(self) -> list[Column]:
        """Return the `week_number`, `week_start` (Monday) and `week_end` (Sunday) columns."""
        week_end = date_sub(lit(self.last_day), (col("week_number") - 1) * 7)
        return [
            col("week_number"),
            date_sub(week_end, 6).alias("week_start"),
            week_end.alias("week_end"),
        ]

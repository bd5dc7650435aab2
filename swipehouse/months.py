"""Calendar month type, the granularity at which transactions are loaded, partitioned and reported."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple


class Month(NamedTuple):
    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @classmethod
    def numbered(cls, number: int) -> Month:
        year, offset = divmod(number, 12)
        return cls(year, offset + 1)

    @classmethod
    def before(cls, run_date: date) -> Month:
        """Return the reporting month, the one before ``run_date``; a January run reports on December."""
        return cls.of(run_date).shifted(-1)

    @property
    def number(self) -> int:
        """Months since year 0, so that consecutive months have consecutive numbers."""
        return self.year * 12 + self.month - 1

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day of the next month."""
        return self.shifted(1).start

    def shifted(self, months: int) -> Month:
        return Month.numbered(self.number + months)

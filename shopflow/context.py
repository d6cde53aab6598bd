"""Run parameters shared by every job: the random seed, the run time and the email domain."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class RunContext:
    """Everything a job needs besides its input tables.

    ``seed`` drives every random draw (draws are hashes of the seed and a row key, so a
    rerun or a different partitioning gives the same values). ``as_of`` is the run time,
    used for creation times, relative dates and the date inside order numbers; it is a
    UTC wall-clock time without zone. ``domain`` is the placeholder email domain given to
    reviewer accounts.
    """

    seed: int = 42
    as_of: datetime = datetime(2024, 2, 29, 12, 0, 0)
    domain: str = "example.com"

    @property
    def as_of_text(self) -> str:
        return self.as_of.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def as_of_date_text(self) -> str:
        return self.as_of.strftime("%Y%m%d")

    @property
    def email_suffix(self) -> str:
        return "@" + self.domain


DEFAULT_CONTEXT = RunContext()

"""Metadata that identifies a pipeline run."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from wardscore.functions.times import to_naive_utc


@dataclass(frozen=True)
class Run:
    """A run ID and logical timestamp. Jobs never read the system clock, so reruns are deterministic."""

    id: str
    now: datetime

    @classmethod
    def at(cls, now: datetime, run_id: str | None = None) -> Self:
        """Create a run at `now`, assumed to be UTC if naive. Default IDs sort chronologically as strings."""
        now = to_naive_utc(now)
        return cls(run_id or f"{now:%Y%m%dT%H%M%S}", now)

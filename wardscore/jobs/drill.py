"""Fault injection: fail a refresh at its two most critical points, then recover from persisted state alone."""

from contextlib import suppress
from dataclasses import dataclass, field
from threading import Semaphore

from wardscore.feeds import Feed
from wardscore.jobs.ingest import link_history
from wardscore.jobs.refresh import refresh_from
from wardscore.jobs.run import Run
from wardscore.sources.inputs import Inputs
from wardscore.sources.lakehouse import Lakehouse
from wardscore.sources.raw_table import RawTable
from wardscore.sources.table import Table


class InjectedFailure(Exception):
    """Raised by the recovery drill to abort a run deliberately."""


@dataclass(frozen=True)
class _FaultInjectingTable(RawTable):
    stops_left: Semaphore = field(kw_only=True)

    def _swap_in(self, staging_dir: str, *args: object) -> None:
        if self.stops_left.acquire(blocking=False):
            raise InjectedFailure(
                f"the files in {staging_dir} were about to join {self.path}"
            )
        super()._swap_in(staging_dir, *args)


@dataclass(frozen=True)
class FailDuringLoadLakehouse(Lakehouse):
    """Fails the first load that has staged its files, just before it commits. Other feeds load normally."""

    stops_left: Semaphore = field(default_factory=Semaphore)

    def raw(self, feed: Feed) -> RawTable:
        return _FaultInjectingTable(
            **vars(super().raw(feed)), stops_left=self.stops_left
        )


class FailBeforeServingLakehouse(Lakehouse):
    """Fails as soon as a serving table is accessed, after the quality checks have been logged."""

    def serving(self, name: str) -> Table:
        raise InjectedFailure(f"{name} was about to be written")


def refresh_with_injected_failures(lake: Lakehouse, inputs: Inputs, run: Run) -> None:
    """Run the same refresh three times: failing during a load, failing before publishing, and to completion."""
    downloads = inputs.downloads()
    link_history(lake, inputs)
    for lakehouse_cls in (FailDuringLoadLakehouse, FailBeforeServingLakehouse):
        with suppress(InjectedFailure):
            refresh_from(lakehouse_cls(**vars(lake)), downloads, run)
    refresh_from(lake, downloads, run)

"""Lazy views of the curated and serving tables over an input directory."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame

from wardscore.feeds import DIRECTORY, Feed
from wardscore.functions.times import timestamp_literal
from wardscore.plans import benchmarks, scorecard, silver
from wardscore.plans.scorecard import MEASURES, Measure
from wardscore.queries.defaults import RUN
from wardscore.scratch import materialize
from wardscore.sources.inputs import Inputs


class Views(Inputs):
    """Input tables and the views derived from them. Each view reads only the raw tables it needs."""

    def hospitals(self, needed: Collection[str] | None = None) -> DataFrame:
        """Return the hospital dimension with at least the `needed` columns (all columns by default)."""
        return silver.hospitals(self.raw(DIRECTORY), needed=needed)

    def measures(self, feed: Feed, needed: Collection[str] | None = None) -> DataFrame:
        """Return the latest record per key for a measure feed, with at least the `needed` columns."""
        return silver.get_latest_records(feed, self.raw(feed), needed=needed)

    def measures_with_state(
        self, feed: Feed, needed: Collection[str] | None = None
    ) -> DataFrame:
        """Return `measures` enriched with each hospital's state."""
        return silver.with_state(
            self.measures(feed, needed), self.hospitals(needed=["state"])
        )

    def scorecard(
        self,
        measures: Sequence[Measure] = MEASURES,
        *,
        keep: Sequence[str] = (),
        built_at: Column | None = None
    ) -> DataFrame:
        """Build the scorecard with the given measures populated."""
        raw_tables = self.raw_tables([DIRECTORY, *scorecard.get_source_feeds(measures)])
        built_at = timestamp_literal(RUN.now) if built_at is None else built_at
        return scorecard.build_from_raw(
            raw_tables, built_at, measures=measures, keep=keep
        )

    def stored_scorecard(
        self, *, keep: Sequence[str] = (), built_at: Column | None = None
    ) -> DataFrame:
        """Materialize the full scorecard in scratch storage, for plans that read it multiple times."""
        return materialize(self.scorecard(keep=keep, built_at=built_at), "scorecard")

    def rating_benchmarks(self) -> DataFrame:
        """Return each hospital's rating percentile within its peer group, using only the directory feed."""
        return benchmarks.rating_benchmarks(self.scorecard(measures=()))

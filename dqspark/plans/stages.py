"""Lazy stages of the job for a set of raw feeds.

raw -> standardized -> deduped -> validated (tagged) -> clean / quarantine.
Customers are validated first; events and orders check orphans against the
same day's clean customers.  Nothing here runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ..feeds import CUSTOMERS, DAY, EVENTS, ORDERS, REJECT_REASON, FeedSpec, Options, standardize
from ..operators import dedupe, validate
from ..sources.raw import RawFeeds, delivery_days


class FeedStages:
    """All stages of the three feeds over the given raw rows."""

    def __init__(self, raw: RawFeeds, options: Options | None = None,
                 days_in_plan: int | None = None, keep_null_keys: bool = False,
                 customer_spec: FeedSpec = CUSTOMERS):
        """Validated customers are always checkpointed
        when a checkpoint folder is set: they are small and feed every orphan
        check, and the checkpoint keeps the Python status scorer out of the
        event and order plans.
        """
        self.raw = raw
        self._validated: dict[str, DataFrame] = {}
        self.options = options or Options()
        self.days_in_plan = days_in_plan
        self.keep_null_keys = keep_null_keys
        self.specs = {"customers": customer_spec, "events": EVENTS, "orders": ORDERS}

    # -- standardized and deduped ------------------------------------------
    def standardized(self, feed: str) -> DataFrame:
        return standardize(self.raw.feed(feed), self.specs[feed], self.options)

    def deduped(self, feed: str) -> DataFrame:
        spec = self.specs[feed]
        std = self.standardized(feed)
        if spec.key not in std.columns:
            # The column gate quarantines the whole delivery; there is no id to choose a best row by.
            return std
        if self.keep_null_keys and feed != "customers":
            return dedupe.best_row_keep_missing(std, spec)
        return dedupe.best_row(std, spec)

    def cleaned(self, feed: str) -> DataFrame:
        """Deduped rows with the spec's output columns only."""
        d = self.deduped(feed)
        return d.select(*self.specs[feed].output_columns(d))

    # -- validated ----------------------------------------------------------
    def _tag(self, feed: str, customers_clean: DataFrame | None) -> DataFrame:
        spec = self.specs[feed]
        d = self.deduped(feed)
        tagged = validate.tag(d, spec, customers_clean, self.options, self.days_in_plan)
        return tagged.select(*spec.output_columns(d), REJECT_REASON)

    def _checkpoint(self, df: DataFrame) -> DataFrame:
        sc = df.sparkSession.sparkContext
        if sc._jsc.sc().getCheckpointDir().isDefined():
            return df.checkpoint(eager=True)
        return df

    @cached_property
    def customers_validated(self) -> DataFrame:
        return self._checkpoint(self._tag("customers", None))

    @property
    def customers_clean(self) -> DataFrame:
        return validate.split(self.customers_validated)[0]

    def validated(self, feed: str) -> DataFrame:
        if feed == "customers":
            return self.customers_validated
        if feed not in self._validated:
            self._validated[feed] = self._tag(feed, self.customers_clean)
        return self._validated[feed]

    def checkpointed(self, feed: str, *columns: str) -> DataFrame:
        """Some columns of a validated feed, checkpointed once for a report that reads them in several branches."""
        return self._checkpoint(self.validated(feed).select(DAY, REJECT_REASON, *columns))

    def clean(self, feed: str) -> DataFrame:
        return validate.split(self.validated(feed))[0]

    def quarantine(self, feed: str) -> DataFrame:
        return validate.split(self.validated(feed))[1]

    def run_days(self) -> DataFrame:
        return delivery_days(self.raw)

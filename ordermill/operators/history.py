"""Slowly changing dimension (SCD Type 2) history, with one version per validity interval."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.frames import cached, collect_distinct_dates
from ordermill.functions.keys import surrogate_key
from ordermill.functions.times import timestamp_ntz_literal, day_of
from ordermill.operators.joins import filter_by_batch_keys
from ordermill.session import run_together
from ordermill.sources.store import StoreView, Table, TableStore, Transaction

_OPENED_ON = "opened_on"


@dataclass(frozen=True)
class HistoryTable:
    """SCD Type 2 history of the `tracked` columns per `key`, updated by `merge` or `take_snapshot`.

    Each observation timestamp is one run. If a key has several rows in a run, the greatest tracked
    values are used, with the maximum of each `payload` column among the rows with those values.
    A version keeps its initial payload, and versions are partitioned by start date.
    """

    name: str
    key: str
    tracked: tuple[str, ...]
    payload: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        """The table of versions."""
        return Table(self.name, _OPENED_ON)

    @property
    def sightings_table(self) -> Table:
        """The table of all observations processed by `merge`, including those with no change."""
        return Table(f"{self.name}_sightings")

    @property
    def _columns(self) -> list[str]:
        return [self.key, "valid_from", "valid_to", *self.tracked, *self.payload]

    def versions(self, observations: DataFrame, timestamp_col: str) -> DataFrame:
        """Derive the full history from observations, without storing it."""
        return self._changes(self._sightings(observations, timestamp_col))

    def read(self, store_view: StoreView) -> DataFrame:
        """Read the stored history. `valid_to` is null for the open version."""
        version_id = surrogate_key(self.key, "valid_from")
        return store_view.read(self.table).select(
            *self._columns, version_id.alias("version_id")
        )

    def merge(
        self, store: TableStore, observations: DataFrame, timestamp_col: str
    ) -> None:
        """Merge runs into the stored history in any order, leaving unobserved keys unchanged.

        Each observed key's history is recomputed from all its observations, so late-arriving rows
        are ordered correctly. Only partitions with changed versions are rewritten, and the merge
        is idempotent.
        """
        with (
            store.transaction() as transaction,
            cached(self._sightings(observations, timestamp_col)) as incoming,
        ):
            if self.table not in transaction:
                run_together(
                    store.spark,
                    lambda: transaction.replace(self.sightings_table, incoming),
                    lambda: transaction.replace(
                        self.table, self._dated(self._changes(incoming))
                    ),
                )
                return
            stored = transaction.read(self.sightings_table)
            with cached(filter_by_batch_keys(incoming, stored, [self.key])) as existing:
                old_versions = self._changes(existing)
                new_versions = self._changes(existing.unionByName(incoming))
                run_together(
                    store.spark,
                    lambda: transaction.append(
                        self.sightings_table, incoming.exceptAll(existing)
                    ),
                    lambda: self._revise(transaction, old_versions, new_versions),
                )

    def take_snapshot(
        self, store: TableStore, current: DataFrame, snapshot_time: datetime
    ) -> None:
        """Record a table's current state as one run. `current` must have one row per key.

        The snapshot is always treated as newer than the stored history. On a rerun or out-of-order
        run, a changed key's new version starts one second after the start of its open version.
        """
        snapshot = current.select(
            self.key,
            timestamp_ntz_literal(snapshot_time).alias("valid_from"),
            *self.tracked,
            *self.payload,
        )
        with store.transaction() as transaction:
            if self.table not in transaction:
                transaction.replace(
                    self.table, self._dated(self.versions(snapshot, "valid_from"))
                )
                return
            open_versions = transaction.read(self.table).where("valid_to IS NULL")
            previous = open_versions.select(
                self.key, F.struct(*self._columns).alias("_was")
            )
            is_unchanged = F.struct(*self.tracked) == F.struct(
                *(f"_was.{name}" for name in self.tracked)
            )
            joined = snapshot.join(previous, self.key, "left")
            with cached(joined.where(F.isnull("_was") | ~is_unchanged)) as changed:
                valid_from = F.expr(
                    "greatest(valid_from, _was.valid_from + INTERVAL 1 SECOND)"
                )
                old_versions = changed.where("_was IS NOT NULL").select("_was.*")
                updates = changed.withColumn("valid_from", valid_from).drop("_was")
                new_versions = self.versions(
                    old_versions.drop("valid_to").unionByName(updates), "valid_from"
                )
                self._revise(transaction, old_versions, new_versions)

    def _sightings(self, observations: DataFrame, timestamp_col: str) -> DataFrame:
        """Deduplicate observations, limiting each key to one row per run and tracked state."""
        grouped = observations.groupBy(
            self.key, F.col(timestamp_col).alias("valid_from"), *self.tracked
        )
        payload_aggs = (F.max(name).alias(name) for name in self.payload)
        return grouped.agg(F.lit(0).alias("_none"), *payload_aggs).drop("_none")

    def _changes(self, observations: DataFrame) -> DataFrame:
        """Build a version for each change in the tracked columns, valid until the next change."""
        window = Window.partitionBy(self.key).orderBy(
            "valid_from", *self.tracked, *self.payload
        )
        state = F.struct(*self.tracked)
        next_valid_from = F.lead("valid_from").over(window)
        return (
            observations.withColumn("_next_sighting", next_valid_from)
            .where("_next_sighting IS DISTINCT FROM valid_from")
            .withColumn("_unchanged", state.eqNullSafe(F.lag(state).over(window)))
            .where("NOT _unchanged")
            .withColumn("valid_to", next_valid_from)
            .select(*self._columns)
        )

    def _dated(self, versions: DataFrame) -> DataFrame:
        return versions.select(*self._columns, day_of("valid_from").alias(_OPENED_ON))

    def _revise(
        self, transaction: Transaction, old_versions: DataFrame, new_versions: DataFrame
    ) -> None:
        """Replace the stored `old_versions` with `new_versions`, applying only the differences."""
        diff = (
            old_versions.withColumn("_gain", F.lit(-1))
            .unionByName(new_versions.withColumn("_gain", F.lit(1)))
            .groupBy(*self._columns)
            .agg(F.sum("_gain").alias("_gain"))
            .where("_gain <> 0")
        )
        with cached(diff):
            deletes = self._dated(diff.where("_gain < 0"))
            inserts = self._dated(diff.where("_gain > 0"))
            partition_dates = collect_distinct_dates(deletes, _OPENED_ON)
            unchanged = transaction.read(self.table, partition_dates).join(
                deletes, [self.key, "valid_from"], "anti"
            )
            transaction.replace_days(
                self.table, unchanged.unionByName(inserts), partition_dates
            )

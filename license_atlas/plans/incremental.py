"""Incrementally maintain Florida's licenses and locations from daily changes."""

import datetime
import itertools
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.functions.times import utc_date, utc_midnight
from license_atlas.operators import florida, locations, updates
from license_atlas.operators.groups import aggregate, union_by_name, sum_exprs
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.records import replace_null_markers
from license_atlas.profiles import FLORIDA
from license_atlas.schemas import INPUT_TABLES, KEY, UPDATE_FIELDS, schema_of
from license_atlas.sources.scratch import scratch_scope, stage
from license_atlas.sources.tables import KeyedTable, Table

_MEASURE_COLUMNS = [*FLORIDA.counts, "total_licenses", "records"]
_UPDATE_SCHEMA = INPUT_TABLES["fl_updates"]


class LicenseStore:
    """An immutable base extract plus the latest update for each license, merged on read.

    Deletes are retained as tombstones so that an older, late-arriving update cannot undo them.
    """

    def __init__(self, spark: SparkSession, path: str):
        record_schema = schema_of("row_ord", *UPDATE_FIELDS)
        self.extract = KeyedTable(
            spark, f"{path}/extract", record_schema, updates.LICENSE_KEY
        )
        self.changes = KeyedTable(
            spark, f"{path}/changes", _UPDATE_SCHEMA, updates.LICENSE_KEY
        )
        self.set_aside = Table(spark, f"{path}/without_number", _UPDATE_SCHEMA)

    def start(self, licenses: DataFrame) -> DataFrame:
        """Initialize the base extract if it does not exist, and return the stored extract."""
        self.extract.start(
            replace_null_markers(licenses.select("row_ord", *UPDATE_FIELDS))
        )
        return self.extract.read()

    @scratch_scope()
    def merge(self, delivery: DataFrame) -> None:
        """Merge a delivery of updates, ignoring duplicate and stale ones."""
        self.changes.merge(stage(self.sort_out(delivery)), tag=None)

    def sort_out(self, delivery: DataFrame) -> DataFrame:
        """Return the latest update for each license if it is newer than any stored update.

        Updates without a license number are quarantined in `set_aside`.
        """
        null_key_updates = (
            replace_null_markers(delivery).filter("license_number IS NULL").distinct()
        )
        self.set_aside.append(
            null_key_updates.join(self.set_aside.read(), "update_id", "left_anti")
        )
        latest_updates = stage(updates.get_latest_updates(updates.numbered(delivery)))
        return updates.filter_newer_updates(
            latest_updates, self.changes.read(near=latest_updates)
        )

    def records(self) -> DataFrame:
        """Return the current records for all licenses."""
        return updates.apply_updates(self.extract.read(), self.changes.read())

    def signed_changes(self, new_updates: DataFrame) -> DataFrame:
        """Return the records that `new_updates` will remove (`sign` = -1) and add (`sign` = 1)."""
        updated_keys = new_updates.select(*updates.LICENSE_KEY)
        base_records = self.extract.read(near=updated_keys)
        replaced = updates.apply_updates(
            lookup_join(
                base_records,
                updated_keys,
                updates.LICENSE_KEY,
                "row_ord",
                how="left_semi",
            ),
            self.changes.read(near=updated_keys).join(
                updated_keys, updates.LICENSE_KEY, "left_semi"
            ),
        )
        added = updates.get_upsert_records(new_updates)
        return union_by_name(
            [replaced.withColumn("sign", F.lit(-1)), added.withColumn("sign", F.lit(1))]
        )


class Delivery(NamedTuple):
    """A batch of updates received in an inclusive range of UTC dates.

    If more rows arrive for the same range, it is treated as a new delivery.
    """

    first_day: datetime.date
    last_day: datetime.date
    rows: int

    @classmethod
    def from_tag(cls, tag: str) -> "Delivery":
        first, last, row_count = tag.split("_")
        return cls(
            datetime.date.fromisoformat(first),
            datetime.date.fromisoformat(last),
            int(row_count),
        )

    @property
    def tag(self) -> str:
        return "_".join(map(str, self))

    def select(self, update_log: DataFrame) -> DataFrame:
        start = utc_midnight(F.lit(self.first_day))
        end = utc_midnight(F.lit(self.last_day + datetime.timedelta(1)))
        return update_log.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )


class IncrementalGold:
    """Florida's gold table, maintained by applying per-location count deltas from each delivery.

    A delivery's new updates are persisted, then merged into the location counts and finally into
    the license store, all under the delivery's tag. After an interruption, the next run completes
    the pending delivery first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.licenses = LicenseStore(spark, f"{path}/licenses")
        self.counts = KeyedTable(
            spark, f"{path}/locations", schema_of(*KEY, *_MEASURE_COLUMNS), KEY
        )
        self.deliveries = Table(spark, f"{path}/deliveries", _UPDATE_SCHEMA)

    def start(self, licenses: DataFrame) -> None:
        """Initialize the base extract and its location counts if they do not exist."""
        self.counts.start(self._count(self.licenses.start(licenses)))

    def catch_up(self, update_log: DataFrame, max_deliveries: int) -> list[Delivery]:
        """Apply unprocessed deliveries from the update log in arrival order."""
        self._apply_last()
        deliveries = self._open_deliveries(update_log, max_deliveries)
        for delivery in deliveries:
            with scratch_scope():
                self.deliveries.append(
                    self.licenses.sort_out(delivery.select(update_log)), delivery.tag
                )
            self._apply_last()
        return deliveries

    def gold(self) -> DataFrame:
        return locations.to_gold(self.counts.read(), FLORIDA)

    def _open_deliveries(
        self, update_log: DataFrame, max_deliveries: int
    ) -> list[Delivery]:
        counts_by_day = dict(
            update_log.groupBy(utc_date("received_at")).count().collect()
        )
        pending_days = set(counts_by_day)
        for committed in map(Delivery.from_tag, self.deliveries.tags()):
            covered_days = {
                day
                for day in counts_by_day
                if committed.first_day <= day <= committed.last_day
            }
            if sum(counts_by_day[day] for day in covered_days) == committed.rows:
                pending_days -= covered_days

        def build_delivery(first: datetime.date, last: datetime.date) -> Delivery:
            row_count = sum(
                count for day, count in counts_by_day.items() if first <= day <= last
            )
            return Delivery(first, last, row_count)

        days_per_delivery = max(1, math.ceil(len(pending_days) / max_deliveries))
        return [
            build_delivery(d[0], d[-1])
            for d in itertools.batched(sorted(pending_days), days_per_delivery)
        ]

    @scratch_scope()
    def _apply_last(self) -> None:
        last_commit = self.deliveries.commits()[-1:]
        if not last_commit or self.licenses.changes.tagged(tag := last_commit[0].tag):
            return
        new_updates = self.deliveries.read(last_commit)
        if not self.counts.tagged(tag):
            counts_by_sign = self._count(
                self.licenses.signed_changes(new_updates), per=["sign"]
            )
            delta = stage(
                aggregate(
                    counts_by_sign,
                    KEY,
                    *[f"sum(sign * {c}) AS {c}" for c in _MEASURE_COLUMNS],
                )
            )
            previous_counts = self.counts.read(near=delta).join(delta, KEY, "left_semi")
            totals = aggregate(
                union_by_name([previous_counts, delta]),
                KEY,
                *sum_exprs(_MEASURE_COLUMNS),
            )
            self.counts.merge(totals.filter("records > 0"), tag, replaced=delta)
        self.licenses.changes.merge(new_updates, tag)

    @staticmethod
    def _count(records: DataFrame, per: list[str] | None = None) -> DataFrame:
        eligible = florida.filter_eligible_licenses(records)
        return locations.count_by_location(
            eligible, FLORIDA, "count(*) AS records", per=per or []
        )

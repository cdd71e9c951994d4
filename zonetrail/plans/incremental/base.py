"""Base class for tables updated incrementally by batch or streaming jobs.

Each table persists compact state alongside its result, so applying a delivery never rescans the raw history and writes
only the rows for affected users, days or pairs. Late-arriving rows are merged in event-time order: after any sequence
of deliveries, the result matches a full rebuild over all of them.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from zonetrail.operators.rows import label_changes
from zonetrail.operators.zoning import ZoneListError, Zones
from zonetrail.sinks.folders import Folder
from zonetrail.sinks.scratch import scratch_scope
from zonetrail.sinks.versions import VersionedTables

RESULT_TABLE = "mart"

_ZONES_FILE = "_zones"

log = logging.getLogger(__name__)


class IncrementalTable(ABC):
    """A result table with primary key ``keys``, stored under ``folder`` with the state tables in ``state_keys``.

    The state contains zone ids, so all deliveries must use the same zones. A new zone list requires a new folder.
    """

    keys: tuple[str, ...]
    state_keys: Mapping[str, Sequence[str]] = {}

    def __init__(self, spark: SparkSession, folder: str, zones: Zones):
        self.spark = spark
        self.folder = folder
        self.zones = zones
        self.store = VersionedTables(
            spark, folder, {RESULT_TABLE: self.keys, **self.state_keys}
        )

    def apply(self, raw_events: DataFrame, delivery_id: str) -> bool:
        """Apply a delivery of raw events atomically. Return False if ``delivery_id`` was already applied."""
        if self.store.has_applied(delivery_id):
            log.info(
                "Skipping delivery %s, which %s already has", delivery_id, self.folder
            )
            return False
        self._check_zones()
        with scratch_scope(self.spark):
            self.store.upsert(RESULT_TABLE, self._advance(raw_events))
        self.store.commit(delivery_id)
        return True

    def current(self) -> DataFrame:
        """Return the result table as of the latest delivery."""
        return self.store.read(RESULT_TABLE)

    def changes(self) -> DataFrame:
        """Return the current result with each row's ``change_type`` relative to the previous version."""
        return label_changes(self._previous(), self.current(), self.keys)

    def _check_zones(self) -> None:
        folder = Folder(self.spark, self.folder)
        if not self.store.version:
            folder.write_text(_ZONES_FILE, self.zones.digest)
        elif folder.read_text(_ZONES_FILE) != self.zones.digest:
            raise ZoneListError(f"{self.folder} was built with another zone list")

    def _previous(self) -> DataFrame:
        return (
            self.store.read(RESULT_TABLE, self.store.version - 1)
            if self.store.version > 1
            else self.current().limit(0)
        )

    @abstractmethod
    def _advance(self, raw_events: DataFrame) -> DataFrame:
        """Update the state tables with a delivery and return the rows to upsert into the result."""

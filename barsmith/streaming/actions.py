"""Emit one notification for each new or corrected dividend or split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barsmith.operators.actions import action_events
from barsmith.operators.keyed import lookup_keys, null_safe_join
from barsmith.schemas import ACTION_KEY, CORE_ACTIONS, RAW_ACTIONS, STRING
from barsmith.sources.append_table import AppendTable
from barsmith.sources.core_store import CoreStore
from barsmith.sources.scratch import materialize
from barsmith.streaming.runner import LiveTable

ACTION_NOTICES = CORE_ACTIONS.extended("action_notices", notice=STRING)


def detect_action_changes(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return events not in ``existing``, labeled ``correction`` if the key exists, else ``new``."""
    changes = null_safe_join(
        events, existing.distinct(), CORE_ACTIONS.columns, "left_anti"
    )
    existing_keys = (
        existing.select(*ACTION_KEY)
        .distinct()
        .withColumn("notice", F.lit("correction"))
    )
    return null_safe_join(changes, existing_keys, ACTION_KEY, "left").fillna(
        {"notice": "new"}
    )


class ActionNotifier(LiveTable):
    """Emits one notice per corporate action missing from ``core``, though loads repeat old actions.

    The notices table serves as the deduplication state. A streaming ``dropDuplicates`` would keep a
    second copy of it and shuffle all duplicates of an action to a single task.
    """

    inputs = (RAW_ACTIONS,)

    def __init__(self, spark: SparkSession, folder: str, core: CoreStore):
        super().__init__(spark, folder, ACTION_NOTICES.name)
        self._core = core
        self._notices = AppendTable(spark, folder, ACTION_NOTICES)

    def read(self) -> DataFrame:
        return self._notices.read()

    def _writer(self, raw_actions: DataFrame) -> DataStreamWriter:
        return action_events(raw_actions).writeStream.foreachBatch(self._announce)

    def _announce(self, events: DataFrame, batch_id: int) -> None:
        # Materializing gives the batch a known size, so a small one can filter history at scan time.
        events = materialize(events.distinct(), "events")
        instruments = lookup_keys(events, ["instrument_id"])
        existing_notices, core_actions = (
            null_safe_join(history, instruments, ["instrument_id"], "left_semi")
            for history in (self.read(), self._core.read(CORE_ACTIONS))
        )
        pending_events = null_safe_join(
            events, existing_notices, events.columns, "left_anti"
        )
        self._notices.append(
            detect_action_changes(pending_events, core_actions), str(batch_id)
        )

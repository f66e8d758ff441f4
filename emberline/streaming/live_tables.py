"""Merge-on-read tables that are updated by a stream and expose one current row per key."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.versions import latest_per_key
from emberline.sources.folder import DataFolder
from emberline.sources.tables import WRITE_COLUMN, Layout
from emberline.streaming import runner

Transform = Callable[[DataFrame], DataFrame]

_COMPACTED = "fold"


def keep_last_written(*keys: str) -> Transform:
    """Return a transform that deduplicates by key, keeping the most recently written row."""
    return lambda df: latest_per_key(df, keys, [WRITE_COLUMN])


@dataclass(frozen=True)
class LiveTable:
    """A table where each micro-batch appends one row per updated key, so cost scales with batch size.

    Reads apply `combine` to merge rows from multiple writes into one per key. The affected
    partitions are compacted after every `fold_after` appends.
    """

    layout: Layout
    combine: Transform
    fold_after: int = 24

    def read(
        self, folder: DataFolder, partitions: Collection | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to the given partitions."""
        table = folder.table(self.layout).pinned()
        df = table.read(partitions, with_write=True)
        if any(len(writes) > 1 for writes in table.live_writes().values()):
            df = self.combine(df)
        return df.select(*self.layout.columns)

    def add(self, folder: DataFolder, df: DataFrame, label: str) -> None:
        """Append `df` once per label and compact if due. `df` must have at most one row per key."""
        table = folder.table(self.layout)
        table.append_once(df, label)
        if table.appends_in_a_row() < self.fold_after:
            return
        live_writes = table.live_writes()
        dirty_partitions = [
            partition
            for partition in live_writes
            if live_writes[partition][0].label != _COMPACTED
        ]
        if len(dirty_partitions) == len(live_writes):
            table.replace(self.read(folder), _COMPACTED)
        else:
            table.replace_partitions(
                self.read(folder, dirty_partitions), dirty_partitions, _COMPACTED
            )

    def follow(
        self,
        stream_df: DataFrame,
        folder: DataFolder,
        trigger_interval: str | None,
        summarise: Transform | None = None,
    ) -> StreamingQuery:
        """Start appending micro-batches; `summarise`, if given, first reduces each to one row per key."""

        def write_batch(batch_df: DataFrame, label: str) -> None:
            self.add(folder, summarise(batch_df) if summarise else batch_df, label)

        return runner.start(
            stream_df, folder, self.layout, write_batch, trigger_interval
        )

"""Keeping the published reports current while order state changes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from orderlane.sources.published import read_published

DEFAULT_INTERVAL_SECONDS = 120


class ReportRefresher:
    """Refresh reports after committed updates of the order state, at most once per interval.

    Pass an instance as a consumer's ``on_commit``. Call :meth:`finish` once the stream is drained
    to publish what changed within the last interval.
    """

    def __init__(self, folder: str, interval_seconds: float = DEFAULT_INTERVAL_SECONDS):
        self.folder = folder
        self.interval = interval_seconds
        self.last_run: float | None = None
        self.pending = False
        self.runs = 0

    def __call__(self, state: DataFrame) -> None:
        if self.last_run is None or time.monotonic() - self.last_run >= self.interval:
            self._run(state)
        else:
            self.pending = True

    def finish(self, state: DataFrame) -> None:
        if self.pending or self.last_run is None:
            self._run(state)

    def _run(self, state: DataFrame) -> None:
        from orderlane.plans.publishing import refresh_once

        refresh_once(state, self.folder)
        self.last_run = time.monotonic()
        self.pending = False
        self.runs += 1


def refresh_on_change(spark: SparkSession, state_folder: str, out: str, checkpoint: str,
                      interval_seconds: float = DEFAULT_INTERVAL_SECONDS, available_now: bool = False):
    """The report job's loop: re-run it whenever the order state has a new version, once per interval.

    The rows that make versions current are watched as a stream, so a version that is still being
    written is never read. The folder may still be empty when the loop starts.
    """
    from orderlane.plans.publishing import refresh_once

    versions = spark.readStream.schema("version string, tables array<string>").parquet(f"{state_folder}/version[s]")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh_once(read_published(batch.sparkSession, state_folder, "order_state").drop("version"), out)

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{int(interval_seconds)} seconds"}
    return versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(**trigger).start()

"""How many rows each streaming job dropped because they came after its watermark."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql.streaming.listener import StreamingQueryListener

_log = logging.getLogger(__name__)


class LateRows(StreamingQueryListener):
    """Counts dropped rows by query name in ``dropped`` and logs a warning for each batch that drops some.

    Register it before the jobs start: ``spark.streams.addListener(LateRows())``.
    Spark counts rows where state takes them in.  Ahead of a windowed sum that is after
    the rows of a group have been added up within each task, so there a count is that
    of late groups, and 0 still means that no row was late.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        self.dropped[event.name] += 0

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        self.dropped[progress.name] += late
        if late:
            _log.warning("%s: %d rows of batch %d came after the watermark", progress.name, late, progress.batchId)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

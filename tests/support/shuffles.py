"""Collect shuffle write metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that, on exit, holds the shuffle ``rows`` and ``bytes`` the block wrote."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    totals = Counter()
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    start_offset = log_path.stat().st_size
    yield totals
    drain_listener_bus()
    with log_path.open("rb") as log:
        log.seek(start_offset)
        for line in log:
            if (
                line.startswith(b'{"Event":"SparkListenerTaskEnd"')
                and b"Task Metrics" in line
            ):
                write_metrics = json.loads(line)["Task Metrics"][
                    "Shuffle Write Metrics"
                ]
                totals["rows"] += write_metrics["Shuffle Records Written"]
                totals["bytes"] += write_metrics["Shuffle Bytes Written"]

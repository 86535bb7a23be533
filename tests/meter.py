"""Collect input and shuffle row counts for labelled Spark jobs from the event log."""

import json
import threading
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    read: int
    shuffled: int


class MetricsCollector:
    """Context manager that writes a Spark event log to ``folder`` and aggregates its task metrics by label."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.context = spark.sparkContext._jsc.sc()
        self.folder = folder
        jvm = spark._jvm
        uncompressed_conf = self.context.getConf().set(
            "spark.eventLog.compress", "false"
        )
        conf = uncompressed_conf.set("spark.eventLog.rolling.enabled", "false")
        uri = jvm.java.net.URI(folder.as_uri())
        self.log = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), uri, conf
        )
        self.labels = {}
        self.read = Counter()
        self.shuffled = Counter()
        self.offset = 0
        self.lock = threading.Lock()

    def __enter__(self):
        self.log.start()
        self.context.addSparkListener(self.log)
        return self

    def __exit__(self, *exc_info):
        self.context.removeSparkListener(self.log)
        self.log.stop()

    @contextmanager
    def labelled(self, label: str):
        """Tag jobs submitted by this thread, and by any threads or streaming queries it starts, with ``label``."""
        self.context.setLocalProperty("label", label)
        yield
        self.context.setLocalProperty("label", None)

    def cost(self, label: str) -> JobMetrics:
        self.context.listenerBus().waitUntilEmpty(120_000)
        with self.lock, open(next(self.folder.glob("work*")), "rb") as log_file:
            log_file.seek(self.offset)
            complete_lines, newline, _ = log_file.read().rpartition(b"\n")
            self.offset += len(complete_lines + newline)
            for line in complete_lines.split(b"\n"):
                if line.startswith(
                    (
                        b'{"Event":"SparkListenerStageSubmitted',
                        b'{"Event":"SparkListenerTaskEnd',
                    )
                ):
                    self._book(json.loads(line))
            return JobMetrics(self.read[label], self.shuffled[label])

    def measure(self, action) -> tuple[object, JobMetrics]:
        label = uuid.uuid4().hex
        with self.labelled(label):
            result = action()
        return result, self.cost(label)

    def _book(self, event: dict) -> None:
        if "Stage Info" in event:
            self.labels[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "label"
            )
        elif metrics := event.get("Task Metrics"):
            label = self.labels.get(event["Stage ID"])
            self.read[label] += metrics["Input Metrics"]["Records Read"]
            self.shuffled[label] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]

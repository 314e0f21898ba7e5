"""Continuously maintained tables of every sensor's latest values, on Apache Spark."""

import sys

from pyspark import cloudpickle

from lastknown.manager import AsyncSensorTypes, SensorTypes
from lastknown.operators.latest import latest_by_offset
from lastknown.sources.folders import Folder
from lastknown.sources.logs import KafkaLog, ParquetLog
from lastknown.sources.registry import SchemaRegistry
from lastknown.sources.topics import Topics
from lastknown.streaming.named import NamedStream
from lastknown.streaming.subscribers import Subscriber

__all__ = [
    "AsyncSensorTypes",
    "Folder",
    "KafkaLog",
    "NamedStream",
    "ParquetLog",
    "SchemaRegistry",
    "SensorTypes",
    "Subscriber",
    "Topics",
    "latest_by_offset",
]

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

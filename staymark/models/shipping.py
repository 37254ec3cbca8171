"""Broadcast task code to the executors once, for jobs that make hundreds of short passes.

A closure is pickled for every pass and unpickled in every task. A broadcast is pickled once, and
Spark's Python workers cache it across tasks.
"""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# More GC-tracked objects than this at the start of a task means the worker has imported libraries.
_LIBRARY_OBJECTS = 20_000


class BroadcastWorker:
    """A broadcast object of bounded size, whose methods transform Arrow batches."""

    def __init__(self, spark: SparkSession, worker: Any):
        self._broadcast = spark.sparkContext.broadcast(_PickleByValue(worker))

    def task(self, method: str, *args: Any) -> Callable:
        """Return a partition function that calls ``method(batches, *args)``.

        Broadcast arguments are replaced by their values.
        """
        broadcast = self._broadcast

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers run a full garbage collection after each task, scanning NumPy and PyArrow
            # objects too unless they are frozen. That takes as long as a short task itself.
            if len(gc.get_objects()) > _LIBRARY_OBJECTS:
                gc.freeze()
            resolved_args = [
                arg.value if isinstance(arg, Broadcast) else arg for arg in args
            ]
            return getattr(broadcast.value, method)(batches, *resolved_args)

        return process_partition

    def release(self) -> None:
        """Unpersist the broadcast from the executors."""
        self._broadcast.unpersist()


class _PickleByValue:
    """Serializes an object with cloudpickle, so that executors need not import its module."""

    def __init__(self, content: Any):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)

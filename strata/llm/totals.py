"""Results over all rows of a table, combined in a tree so that no task or driver takes them all."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


def combine(rows: DataFrame, measure: Callable[[pa.RecordBatch], Any], merge: Callable, empty: Any) -> Any:
    """``measure`` of every batch of ``rows``, merged into one value.

    A task returns one value for all its rows, so what reaches the driver
    doesn't grow with them.  ``empty`` is the value of a table without rows.
    """

    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        found = reduce(merge, map(measure, batches), empty)
        yield pa.RecordBatch.from_pydict({"found": [pickle.dumps(found)]})

    found = rows.mapInArrow(per_task, "found binary").rdd.map(lambda row: pickle.loads(row.found))
    return found.treeAggregate(empty, merge, merge)

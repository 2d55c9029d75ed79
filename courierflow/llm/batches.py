"""Arrow batches cut to a size that suits functions whose results are larger than their input."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)

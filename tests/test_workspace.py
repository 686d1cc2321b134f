"""Working tables that jobs store between their steps."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from clicklens.workspace import stored

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_python_functions_of_a_stored_table_get_small_batches(spark):
    def sizes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"rows": [len(frame)]})

    before = spark.conf.get(BATCH)
    batches = [r.rows for r in stored(spark.range(0, 5_000, 1, 1).mapInPandas(sizes, "rows long"), "batches").collect()]
    assert sum(batches) == 5_000 and max(batches) <= 1_000
    assert spark.conf.get(BATCH) == before

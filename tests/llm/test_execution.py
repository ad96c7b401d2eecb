"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeloom.llm.execution import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)

TEXT_BYTES = 10_000


@pytest.mark.parametrize("chosen", [None, 8 << 20])
def test_batch_size_uses_default_limit_unless_configured(spark, chosen):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [len(batch) * TEXT_BYTES]}) for batch in batches
        )

    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, chosen)
    limit_arrow_batch_size(session)
    texts = session.range(2000, numPartitions=1).select(
        F.repeat(F.lit("a"), TEXT_BYTES)
    )
    sizes = [
        row.size
        for row in texts.toDF("text").mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 2000 * TEXT_BYTES
    assert max(sizes) == pytest.approx(chosen or BATCH_BYTES, rel=0.01)

"""Map-side deduplication to prevent skew from heavily duplicated rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on ``id_column`` within each Arrow batch, ahead of ``dropDuplicates``.

    Streaming ``dropDuplicates`` has no map-side step, so it shuffles all duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)

"""A Bloom filter on document IDs, used to drop most documents before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDS_PER_CELL = 4
_MAX_CELLS = 2**22
_BITS_PER_ID = 4


def build_id_filter(ids: DataFrame) -> Column:
    """Return a predicate that matches every `doc_id` in `ids`, with few false positives.

    The filter is sent to every task and is capped at 32 MB. Beyond a few tens of millions of IDs
    the false positive rate grows, which slows the caller down but must not change its result.
    `ids` is scanned twice.
    """
    num_cells = min(ids.count() // _IDS_PER_CELL + 1, _MAX_CELLS)
    cell_index = F.expr(f"pmod(xxhash64(bigint(doc_id)), {num_cells})")
    # The shift amount is taken modulo 64, so each hash selects one bit of the cell.
    bitmask = F.expr(
        " | ".join(
            f"(1L << hash({seed}, bigint(doc_id)))" for seed in range(_BITS_PER_ID)
        )
    )

    nonzero_cells = (
        ids.groupBy(cell_index.alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    # Use a scalar subquery so the filter is probed inside the JVM, without a Python worker.
    table = pa.table({"cells": pa.ListArray.from_arrays([0, num_cells], cells)})
    return (
        ids.sparkSession.createDataFrame(table).scalar()[cell_index].bitwiseAND(bitmask)
        == bitmask
    )

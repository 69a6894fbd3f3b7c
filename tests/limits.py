"""Low size thresholds that let small inputs exercise the code paths for very large tables."""

import pytest
from reelwise.storage import batches

_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}

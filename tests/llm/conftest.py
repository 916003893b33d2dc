from __future__ import annotations

import pytest

from gatepulse.operators.joins import BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that forces large-input paths: shuffle joins, many Arrow batches per task."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session

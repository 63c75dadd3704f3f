"""Fixtures for the corpus operators."""

import pytest

from hitmeter.llm import partitioning


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the code path used for a large corpus."""
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

import pytest


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Create a session that uses multi-partition shuffle joins, as it would on a large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session

import pytest

from feedloom.session import apply_default_conf


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with few partitions, since these tests run many small jobs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return apply_default_conf(session)

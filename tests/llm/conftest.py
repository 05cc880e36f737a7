import pytest

from sensorweir.operators import joins

_AUTO_BROADCAST_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with and without broadcast joins, as a large corpus is too big to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        spark.conf.set(_AUTO_BROADCAST_KEY, "-1")
    yield
    spark.conf.unset(_AUTO_BROADCAST_KEY)

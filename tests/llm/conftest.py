import pytest

from railtally import runtime
from tests.support import settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcast joins so that operators take their large-corpus code path."""
    monkeypatch.setattr(runtime, "_is_small", lambda *_: False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

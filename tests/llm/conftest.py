from pathlib import Path

import pytest

from ordermill.operators.lookup import BROADCAST_LIMIT_CONF_KEY


@pytest.fixture(scope="session")
def large_dir(data_dir: str) -> str:
    """Return the path to a corpus with enough held-out labels to evaluate a classifier."""
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture
def without_broadcasts(configure) -> None:
    """Disable broadcast joins so that joins are planned as they would be on a large corpus."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_CONF_KEY: "0"}
    )

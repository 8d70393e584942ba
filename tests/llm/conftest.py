"""Fixtures for the corpus operators."""

import pytest

from hourloom.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default broadcast threshold, then with broadcasting disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)

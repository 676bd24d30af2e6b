"""Fixtures for the text operators."""

from collections.abc import Callable

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    limit_broadcasts: Callable[[int], None], request: pytest.FixtureRequest
) -> None:
    """Run a test with the default broadcast threshold, then again with shuffle joins forced."""
    if request.param == "shuffled":
        limit_broadcasts(-1)

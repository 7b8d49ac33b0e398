"""Sample corpus fixture shared by the tests in this directory."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")

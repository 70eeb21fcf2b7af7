"""Fixture for the sample corpus."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the data directory of the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")

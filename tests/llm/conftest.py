"""The table folder that is large enough to learn from."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sf1(data_root) -> str:
    return os.path.join(data_root, "sf0.1")

"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the ``odd``
copy of the tables comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from paddock.session import local_session

    session = local_session(app="paddock-tests", cores="*")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")

"""Folders of the sample tables."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    """Folder of one sample of the stored tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(data_root(), name)

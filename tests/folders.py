"""The tables that tests read, in folders below ``TEST_DATA_DIR``."""

from __future__ import annotations

import os

TABLES = ["loan_extract", "loan_applications", "card_bins", "card_characteristics", "card_settings"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

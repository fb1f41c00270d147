"""Where the tests find their tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)

"""Fixtures for synthetic training data with a known signal and for forcing a small block size."""

import pytest

from assayer.execution import pinned
from assayer.models import blocks


@pytest.fixture(scope="session")
def planted(spark):
    """Return synthetic training data with two binary labels.

    ``y`` depends on ``x`` and ``kind``; ``ring`` depends on the distance from the origin.
    """

    def uniform_expr(seed):
        return f"(pmod(xxhash64('{seed}', id), 2001) / 1000 - 1)"

    features_df = spark.range(3000).selectExpr(
        "id",
        *(f"{uniform_expr(name)} AS {name}" for name in ("x", "z", "noise")),
        "array('a', 'b', 'c')[INT(id % 3)] AS kind",
        "IF(id < 2400, 'train', 'valid') AS split",
        "INT(id % 4) + 1 AS fold",
    )
    return pinned(
        features_df.selectExpr(
            "*",
            f"INT(x + IF(kind = 'b', 0.8, -0.4) + 0.4 * {uniform_expr('luck')} > 0) AS y",
            "INT(x * x + z * z < 0.6) AS ring",
            "array(fold) AS folds",
        )
    )


@pytest.fixture
def many_blocks(monkeypatch):
    """Reduce the block size so that small inputs span more blocks than there are tasks."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)

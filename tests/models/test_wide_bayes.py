"""Test naive Bayes with too many levels to broadcast against a count-based reference."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from assayer import execution
from assayer.models.bayes import fit_naive_bayes
from assayer.models.features import Features


def test_frequent_levels_and_nulls_do_not_skew_partitions(
    table, many_partitions, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 1000)
    rows = [
        (
            ("walk-in", None, f"shop {i}")[i % 3],
            "ab"[i % 5 == 0],
            int(i % 7 < 2 or i % 10 == 0),
        )
        for i in range(3000)
    ]
    class_counts = Counter(y for *_, y in rows)
    level_counts = Counter((level, y) for *levels, y in rows for level in levels)

    def unnormalized_posterior(shop, kind, y):
        observed = [
            (level, cardinality)
            for level, cardinality in ((shop, 1001), (kind, 2))
            if level
        ]
        return class_counts[y] * math.prod(
            (level_counts[x, y] + 1) / (class_counts[y] + n) for x, n in observed
        )

    df = table("shop STRING, kind STRING, y INT", rows)
    model = fit_naive_bayes(df, "y", Features(("shop", "kind")), laplace=1)
    scored = model.transform(df).withColumn("task", spark_partition_id()).collect()
    assert not model.is_broadcast and Counter(row[:3] for row in scored) == Counter(
        rows
    )
    assert max(Counter(row.task for row in scored).values()) < len(rows) / 3
    for row in scored:
        class_scores = [unnormalized_posterior(row.shop, row.kind, y) for y in (0, 1)]
        assert row.predicted == (class_scores[1] > class_scores[0])
        assert row.probability == pytest.approx(max(class_scores) / sum(class_scores))

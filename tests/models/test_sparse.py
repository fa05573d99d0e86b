"""Test regressions on high-cardinality features against dense solvers and known coefficients."""

import numpy as np
import pandas as pd
import pytest

from assayer.jobs.store.profit import FEATURES, store_profit_regressions
from assayer.models.features import Features
from assayer.models.sparse import SparseDesignMatrix
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.filterwarnings(
    "error::assayer.models.features.ConvergenceWarning"
)


def test_linear_and_logistic_objectives_match_dense_solvers(spark, small_tables):
    orders = pd.read_parquet(f"{small_tables}/store_orders.parquet")
    orders = orders.dropna(subset=["profit", *FEATURES.names]).astype(
        {"product_id": int}
    )
    categoricals = orders[list(FEATURES.categorical)].astype("category")
    indicators = pd.get_dummies(categoricals, prefix_sep="=", drop_first=True)
    design = (
        orders[list(FEATURES.numeric)]
        .join(indicators)
        .assign(intercept=1)
        .astype(float)
    )
    x = design.to_numpy()
    profit = orders.profit.to_numpy()
    is_loss = orders.profit.to_numpy() < 0
    l2_mask = design.columns != "intercept"
    objectives = {
        "linear": lambda w: ((x @ w - profit) ** 2).sum(),
        "logistic": lambda w: (np.logaddexp(0, x @ w) - is_loss * (x @ w)).sum()
        + l2_mask @ w**2 / 2,
    }
    dense_weights = {
        "linear": np.linalg.lstsq(x, profit)[0],
        "logistic": np.zeros(len(l2_mask)),
    }
    for _ in range(12):
        probs = 1 / (1 + np.exp(-x @ dense_weights["logistic"]))
        gradient = (probs - is_loss) @ x + l2_mask * dense_weights["logistic"]
        dense_weights["logistic"] -= np.linalg.solve(
            x.T * probs * (1 - probs) @ x + np.diag(l2_mask), gradient
        )

    result = (
        store_profit_regressions(spark, small_tables)
        .toPandas()
        .set_index(["model", "term"])
    )
    assert len(result) == 2 * len(l2_mask)
    for model, objective in objectives.items():
        model_result = result.loc[model].loc[design.columns]
        assert model_result.term_rows.tolist() == (x != 0).sum(axis=0).tolist()
        assert model_result.objective.to_numpy() == pytest.approx(
            objective(model_result.coefficient.to_numpy())
        )
        assert model_result.objective.max() <= 1.0001 * objective(dense_weights[model])


def test_recovers_coefficients_of_high_cardinality_feature(table, no_broadcasts):
    rng = np.random.default_rng(0)
    item_effects = rng.normal(0, 3, 5000)
    shop_effects = {"B": 0.0, "a": 2.0, "é": -1.0}
    items = np.concatenate([np.arange(5000).repeat(4), np.full(10_000, 7)])
    shops = rng.choice(list(shop_effects), len(items))
    sizes = rng.uniform(0, 100, len(items))
    values = (
        5 + 0.25 * sizes + item_effects[items] + [shop_effects[shop] for shop in shops]
    )
    schema = "item BIGINT, shop STRING, size DOUBLE, value DOUBLE"
    rows = zip(
        items, shops, sizes, values + rng.normal(0, 0.01, len(items)), strict=True
    )
    design = SparseDesignMatrix(
        table(schema, rows), Features(("item", "shop"), ("size",)), ["value"]
    )
    model = design.linear_regression("value")
    coefficients = dict(
        collect_sorted_rows(design.coefficients(model), "term", "coefficient")
    )
    assert len(coefficients) == 1 + design.width == 5003
    assert [coefficients[f"item={i}"] for i in range(1, 5000)] == pytest.approx(
        item_effects[1:] - item_effects[0], abs=0.05
    )
    other_coefficients = [coefficients[term] for term in ("size", "shop=a", "shop=é")]
    assert other_coefficients == pytest.approx([0.25, 2, -1], abs=0.01)

    test_df = table(
        schema, [(0, "B", 4.0, None), (1, "new", 4.0, None), (2, "a", None, None)]
    )
    scored, *unscored = collect_sorted_rows(
        model.transform(test_df), "item", "predicted"
    )
    assert scored[1] == pytest.approx(6 + item_effects[0], abs=0.05) and unscored == [
        (1, None),
        (2, None),
    ]


def test_identical_rows_fit_linear_but_not_logistic_model(table):
    df = table("shop STRING, size INT, y INT", [("a", 0, 1)] * 3)
    design = SparseDesignMatrix(df, Features(("shop",), ("size",)), ["y"])
    coefficient_rows = collect_sorted_rows(
        design.coefficients(design.linear_regression("y"))
    )
    assert coefficient_rows == [("intercept", 3, 1.0), ("size", 0, 0.0)]
    assert design.logistic_regression("y") is None

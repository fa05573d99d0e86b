"""Classification, regression, hyperparameter tuning and feature selection.

Each training function takes a DataFrame and returns a model whose ``transform`` adds ``predicted``
(and a ``probability`` or ``score``) to any DataFrame with the same feature columns.
"""

"""Encode binary labels of any type for trainers that expect 0 and 1."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from assayer.functions.levels import map_values
from assayer.models.features import Model
from assayer.operators.encode import encode_ordinal


@dataclass(frozen=True)
class LabelMappedModel:
    """A wrapper that maps a model's 0/1 predictions back to the original ``classes``."""

    model: Model
    classes: tuple[Any, Any]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns; any ``probability`` refers to the second class."""
        decoded_prediction = map_values("predicted", dict(enumerate(self.classes)))
        return self.model.transform(df).withColumn("predicted", decoded_prediction)


def fit_with_classes(
    trainer: Callable[..., Model],
    df: DataFrame,
    label: str,
    classes: tuple[Any, Any],
    **settings: Any,
) -> LabelMappedModel:
    """Encode the two ``classes``, such as no and yes, as 0 and 1, then fit a model.

    Calls ``trainer(df, label, **settings)`` on the encoded data. Any other label value is an error.
    """
    encoded_df = encode_ordinal(
        df, {label: {value: code for code, value in enumerate(classes)}}
    )
    return LabelMappedModel(trainer(encoded_df, label, **settings), classes)

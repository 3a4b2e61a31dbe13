"""Save and load fitted models as JSON, so a model trained on a labelled corpus can score later crawls.

Loading never executes code from the output folder. A secret scanner trained on few examples of a secret type can
leak much about them, so treat it as being as sensitive as its training corpus.
"""

from __future__ import annotations

import json
from dataclasses import asdict, is_dataclass
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from larder.session import single_row_df
from larder.sources.outputs import current_release, publish

Model = TypeVar("Model")


def _listed(array: np.ndarray) -> dict[str, Any]:
    return {
        "dtype": array.dtype.name,
        "shape": array.shape,
        "values": array.ravel().tolist(),
    }


def _deserialize_value(target_type: Any, value: Any) -> Any:
    if target_type is np.ndarray:
        return np.array(value["values"], value["dtype"]).reshape(value["shape"])
    if is_dataclass(target_type):
        return target_type(
            **{
                name: _deserialize_value(hint, value[name])
                for name, hint in get_type_hints(target_type).items()
            }
        )
    if get_origin(target_type) is dict:
        return {
            key: _deserialize_value(get_args(target_type)[1], entry)
            for key, entry in value.items()
        }
    return value


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Publish a `ToxicityModel`, `QualityModel` or `SecretScanner` as the current release in `folder`."""
    record = {
        "kind": type(model).__name__,
        "fields": json.dumps(asdict(model), default=_listed),
    }
    with publish(spark, folder) as release:
        release.write(
            "model",
            single_row_df(spark).select(
                *(lit(value).alias(name) for name, value in record.items())
            ),
        )


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load the latest model saved in `folder`. Raises TypeError if it is not a `model_class`."""
    record = current_release(spark, folder).read("model").first()
    if record.kind != model_class.__name__:
        raise TypeError(f"{folder} holds a {record.kind}, not a {model_class.__name__}")
    return _deserialize_value(model_class, json.loads(record.fields))

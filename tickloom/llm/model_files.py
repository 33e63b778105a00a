"""Save and load fitted classifiers, so a model trained in one job can be reused by later jobs.

A model is stored as one Parquet row on any file system Spark can access. Nothing is pickled, so loading runs no code.
"""

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickloom.llm.language import LanguageModel
from tickloom.llm.toxicity import ToxicityModel


def save_model(
    spark: SparkSession, model: ToxicityModel | LanguageModel, path: str
) -> None:
    """Write ``model`` to a new directory. Fails without overwriting if ``path`` already exists."""
    arrays = {
        name: value
        for name, value in vars(model).items()
        if isinstance(value, np.ndarray)
    }
    params = {name: value for name, value in vars(model).items() if name not in arrays}
    np.savez(buffer := io.BytesIO(), **arrays)
    row = {
        "kind": [type(model).__name__],
        "arrays": [buffer.getvalue()],
        "others": [json.dumps(params)],
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_model[Model: (ToxicityModel, LanguageModel)](
    spark: SparkSession, model_cls: type[Model], path: str
) -> Model:
    """Load the ``model_cls`` instance saved at ``path``, restoring its values bit for bit."""
    row = spark.read.parquet(path).first()
    if row["kind"] != model_cls.__name__:
        raise ValueError(f"{path} holds a {row['kind']}, not a {model_cls.__name__}.")
    params = json.loads(row["others"])
    with np.load(io.BytesIO(row["arrays"])) as arrays:
        return model_cls(
            **arrays,
            **{k: tuple(v) if isinstance(v, list) else v for k, v in params.items()},
        )

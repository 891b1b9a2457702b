"""Saving the fitted quality, toxicity and entity models, so that one fit can serve many jobs."""

import io
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from tonemill.llm.quality import QualityModel
from tonemill.llm.skip_chain import SkipChainModel
from tonemill.llm.toxicity import ToxicityModel
from tonemill.sources.files import Location, publishing

Model = QualityModel | SkipChainModel | ToxicityModel


def _model_path(folder: Location, kind: type) -> Location:
    return folder / f"{kind.__name__}.npz"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new folder, which appears complete or not at all."""
    content = io.BytesIO()
    np.savez(
        content, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    with publishing(Location(spark, path)) as draft:
        _model_path(draft, type(model)).write_bytes(content.getvalue())


def load_model[Kind: Model](spark: SparkSession, kind: type[Kind], path: str) -> Kind:
    """Restore a model of the given class. Its file holds plain arrays, and no code."""
    file = _model_path(Location(spark, path), kind)
    if not file.exists():
        raise ValueError(f"No {kind.__name__} was found in {path}")

    def restore(array: np.ndarray):
        if array.ndim == 0:
            return array.item()
        return tuple(array.tolist()) if array.dtype.kind == "U" else array

    with np.load(io.BytesIO(file.read_bytes())) as arrays:
        return kind(**{name: restore(array) for name, array in arrays.items()})

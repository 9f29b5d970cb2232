"""Saving and loading trained models as small JSON files, so they can be reused across corpora."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tilth.files import Location
from tilth.llm.crf import ChainModel
from tilth.llm.toxicity import ToxicityModel


def save_model(
    spark: SparkSession, model: ChainModel | ToxicityModel, path: str
) -> None:
    """Write the model to ``path`` on any file system that Spark can access. Fails if the path exists."""
    file = Location(spark, path)
    if file.exists():
        raise FileExistsError(path)
    file.write_text(
        json.dumps({type(model).__name__: asdict(model)}, default=np.ndarray.tolist)
    )


def load_extractor(spark: SparkSession, path: str) -> ChainModel:
    return ChainModel(**_fields(spark, path, ChainModel))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    fields = _fields(spark, path, ToxicityModel)
    ngrams = np.array(fields["grams"], np.uint32)
    return ToxicityModel(
        ngrams, np.array(fields["effects"]), np.array(fields["baseline"])
    )


def _fields(spark: SparkSession, path: str, model_class: type) -> dict:
    payload = json.loads(Location(spark, path).read_text() or "{}")
    if model_class.__name__ not in payload:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return payload[model_class.__name__]

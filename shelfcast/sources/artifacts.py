"""Save and load fitted encodings, models and matrices as Parquet and JSON, without pickle."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import fields
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.runtime import run_in_parallel
from shelfcast.sources.versions import Version, Versions


class Artifact:
    """Base class for serializable dataclasses.

    Fields may be DataFrames, tuples of DataFrames, ML pipelines, other artifacts or JSON values.
    """


def save_artifact(versions: Versions, artifact: Artifact, **metadata) -> Artifact:
    """Save a new artifact version and reload it. Earlier versions remain readable throughout."""
    with versions.new(**metadata) as version:
        pending_writes = []
        version.notes["artifact"] = _serialize(artifact, version.folder, pending_writes)
        run_in_parallel(versions.spark, *pending_writes)
    return load_artifact(versions, version)


def load_artifact(versions: Versions, version: Version | None = None) -> Artifact:
    """Load an artifact using only its saved files. Defaults to the latest committed version."""
    version = version or versions.latest()
    return _deserialize(versions.spark, version.notes["artifact"], version.folder)


def _serialize(
    obj: object, path: str, pending_writes: list[Callable[[], None]]
) -> dict:
    if isinstance(obj, Artifact):
        parts = {
            field.name: _serialize(
                getattr(obj, field.name), f"{path}/{field.name}", pending_writes
            )
            for field in fields(obj)
        }
        return {"kind": type(obj).__name__, "parts": parts}
    if isinstance(obj, DataFrame):
        pending_writes.append(partial(obj.write.parquet, path))
        return {"table": obj.schema.jsonValue()}
    if isinstance(obj, tuple) and any(isinstance(item, DataFrame) for item in obj):
        return {
            "items": [
                _serialize(item, f"{path}/{i}", pending_writes)
                for i, item in enumerate(obj)
            ]
        }
    if isinstance(obj, PipelineModel):
        pending_writes.append(partial(obj.save, path))
        return {"pipeline": True}
    return {"value": obj}


def _deserialize(spark: SparkSession, metadata: dict, path: str):
    match metadata:
        case {"kind": class_name, "parts": parts}:
            field_values = {
                name: _deserialize(spark, part, f"{path}/{name}")
                for name, part in parts.items()
            }
            return _kinds(Artifact)[class_name](**field_values)
        case {"table": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(path)
        case {"items": items}:
            return tuple(
                _deserialize(spark, item, f"{path}/{i}") for i, item in enumerate(items)
            )
        case {"pipeline": True}:
            return PipelineModel.load(path)
    return metadata["value"]


def _kinds(base: type) -> dict[str, type]:
    """Return ``base`` and all its direct and indirect subclasses, keyed by class name."""
    return dict(ChainMap({base.__name__: base}, *map(_kinds, base.__subclasses__())))

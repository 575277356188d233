"""Base class for all fitted transformers and models in this package."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.operators.frames import replace_columns

# ``PipelineModel.load`` reads a stage's class name from this file.
_METADATA_FILE = "metadata/part-00000"


@dataclass(eq=False)
class Stage(Model, MLWritable, MLReadable):
    """A ``pyspark.ml`` transformer that stores its fitted parameters in dataclass fields.

    Stages can be chained and saved in a ``PipelineModel`` alongside built-in Spark stages. Fields are
    serialised as JSON; a stage that holds a DataFrame must override ``save_state`` and ``from_state``.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        """Write any large artifacts under ``folder`` and return the remaining JSON-serialisable state."""
        return asdict(self)

    @classmethod
    def from_state(cls, spark: SparkSession, folder: str, state: dict) -> Stage:
        """Restore a stage from the output of ``save_state``."""
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        state = self.stage.save_state(self.sparkSession, path)
        stage_cls = type(self.stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "uid": self.stage.uid,
            "state": state,
        }
        files.write_text(
            self.sparkSession, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        state = json.loads(
            files.read_bytes(self.sparkSession, f"{path}/{_METADATA_FILE}")
        )["state"]
        return self.kind.from_state(self.sparkSession, path, state)


@dataclass(eq=False)
class Projection(Stage):
    """Sets columns from SQL expressions with fitted values inlined as literals, then drops the ``dropped`` columns."""

    expressions: dict[str, str]
    dropped: list[str] = field(default_factory=list)

    def _transform(self, df: DataFrame) -> DataFrame:
        projected_df = replace_columns(df, self.expressions)
        return projected_df.drop(*self.dropped) if self.dropped else projected_df


def chain(*stages: Transformer) -> PipelineModel:
    """Combine stages and pipelines, in order, into a single flat ``PipelineModel``."""
    stage_groups = (
        stage.stages if isinstance(stage, PipelineModel) else [stage]
        for stage in stages
    )
    return PipelineModel([stage for group in stage_groups for stage in group])

"""Experiment tracking: save models and log the parameters and metrics of every trial."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import PipelineModel

from wardscore.jobs.run import Run
from wardscore.operators.frames import from_rows
from wardscore.operators.layout import evenly_sized
from wardscore.sources.lakehouse import Lakehouse
from wardscore.sources.table import Table

_TRIALS_SCHEMA = "run_id string, run_ts timestamp_ntz, parameters map<string,string>, metrics map<string,double>, model_path string"


class Trial(NamedTuple):
    """The parameters and metrics of one model fit. `model_path` is set if the model was saved."""

    parameters: Mapping[str, object]
    metrics: Mapping[str, float | None]
    model_path: str | None = None


def trials_table(lake: Lakehouse, experiment: str) -> Table:
    """Return the experiment's trials table, partitioned by `run_id`."""
    return lake.table(f"models/{experiment}/trials", "run_id", evenly_sized)


def save_model(lake: Lakehouse, experiment: str, model: PipelineModel) -> str:
    """Save a model and its preprocessing stages to a unique path, and return the path."""
    path = lake.folder(f"models/{experiment}/model-{uuid4().hex[:12]}")
    model.save(path)
    return path


def record(lake: Lakehouse, experiment: str, run: Run, trials: Iterable[Trial]) -> None:
    """Write a run's trials, overwriting any existing partition for that run."""
    rows = [
        (
            run.id,
            run.now,
            {name: str(value) for name, value in parameters.items()},
            metrics,
            model_path,
        )
        for parameters, metrics, model_path in trials
    ]
    trials_table(lake, experiment).replace_partitions(
        from_rows(lake.spark, rows, _TRIALS_SCHEMA), [run.id]
    )

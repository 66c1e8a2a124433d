"""Checkpoint a training run and resume it in another session."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from neuraltable.model import Model, Network, Scaler
from neuraltable.run import Metrics, Run
from neuraltable.settings import Settings
from neuraltable.sources.tables import create_local_df, write_tables
from neuraltable.sources.versions import Versions

_STATE_SCHEMA = (
    "name string, settings string, epoch int, sizes array<int>, parameters array<double>, "
    "velocity array<double>, features array<string>, mean array<double>, std array<double>, "
    "train_parts array<bigint>, val_parts array<bigint>, measured string, best_epoch int, "
    "best_parameters array<double>, stopped_epoch int"
)


def save_state(spark: SparkSession, folder: str, run: Run) -> None:
    """Publish all state needed to resume training as a single row."""
    network = run.model.network
    scaler = run.model.scaler
    row = (
        run.name,
        json.dumps(asdict(run.settings)),
        run.epoch,
        network.sizes,
        network.parameters,
        run.velocity,
        scaler.features,
        scaler.mean,
        scaler.std,
        run.train_parts,
        run.val_parts,
        json.dumps(run.measured),
        run.best_epoch,
        run.best_parameters,
        run.stopped_epoch,
    )
    with Versions(spark, folder).publish() as version_path:
        write_tables(
            {"state": create_local_df(spark, [row], _STATE_SCHEMA)}, version_path
        )


def load_state(spark: SparkSession, folder: str) -> Run | None:
    """Load the latest published training state, if any. Partial writes are never published."""
    row = Versions(spark, folder).read("state", _STATE_SCHEMA).first()
    if row is None:
        return None
    return Run(
        name=row.name,
        settings=Settings(**json.loads(row.settings)),
        model=Model(
            Network(tuple(row.sizes), np.array(row.parameters)),
            Scaler(tuple(row.features), np.array(row.mean), np.array(row.std)),
        ),
        velocity=np.array(row.velocity),
        train_parts=tuple(row.train_parts),
        val_parts=tuple(row.val_parts),
        epoch=row.epoch,
        measured={
            int(epoch): Metrics(*entry)
            for epoch, entry in json.loads(row.measured).items()
        },
        best_epoch=row.best_epoch,
        best_parameters=(
            None if row.best_parameters is None else np.array(row.best_parameters)
        ),
        stopped_epoch=row.stopped_epoch,
    )

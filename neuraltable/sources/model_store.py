"""Versioned storage for the settings, histories, weights and scalers of named runs.

A store is a folder. It may contain the four tables unversioned, and each save publishes a new
version of them. A run is read from the latest version that contains it, so saving is an upsert: it
fully replaces the run with that name and leaves other runs unchanged. Run names are never used in
paths, so any string is valid.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from neuraltable.errors import MissingInputError, UnusableDataError
from neuraltable.model import (
    MAX_PARAMETERS,
    Model,
    Network,
    Scaler,
    check_broadcast_size,
    batch_by_parameter_count,
)
from neuraltable.operators.skew import find_hot_keys, salted_join
from neuraltable.run import Run
from neuraltable.schema import TABLES
from neuraltable.settings import DEFAULT_MODEL
from neuraltable.sources.files import exists, require_path
from neuraltable.sources.reports import Report
from neuraltable.sources.tables import (
    create_local_df,
    read_table,
    map_concurrently,
    table_path,
    write_tables,
)
from neuraltable.sources.versions import Versions

log = logging.getLogger(__name__)

STORE_TABLES = ("runs", "run_history", "weights", "scalers")


class ModelStore:
    """Reads and saves the runs in one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._versions = Versions(spark, folder)

    def exists(self) -> bool:
        """Return whether the store's folder exists."""
        return exists(self.spark, self.folder)

    def table(self, name: str, run_ids: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows of one of ``STORE_TABLES``, optionally filtered by run id."""
        df, n_versions = self._stored(name, run_ids)
        if n_versions <= 1:
            return df.drop("version")
        saves_by_run = self._stored("runs", run_ids)[0].groupBy("run_id")
        latest_df = saves_by_run.agg(F.max("version").alias("newest"))
        if name == "run_history":
            df = salted_join(
                df, latest_df, ["run_id"], find_hot_keys(df, "run_id"), "epoch", "left"
            )
        else:
            df = df.join(latest_df, "run_id", "left")
        return df.where("newest IS NULL OR version >= newest").drop("version", "newest")

    def network(self, name: str = DEFAULT_MODEL) -> Network:
        """Load a run's network weights."""
        return _build_network(self._fetched("weights", name), name)

    def scaler(self, name: str = DEFAULT_MODEL) -> Scaler:
        """Load the scaler saved with a run."""
        return _build_scaler(self._fetched("scalers", name), name)

    def network_and_scaler(
        self, name: str = DEFAULT_MODEL, needs_scaler: bool = False
    ) -> tuple[Network, Scaler | None]:
        """Load a run's network and its scaler, if any. Runs from a bundle have no scaler."""
        weights, scaler = map_concurrently(
            self.spark,
            lambda table: self._fetched(
                table, name, required=needs_scaler or table == "weights"
            ),
            ["weights", "scalers"],
        )
        return _build_network(weights, name), (
            None if scaler.empty else _build_scaler(scaler, name)
        )

    def model(self, name: str = DEFAULT_MODEL) -> Model:
        """Load a run's network and scaler as a ``Model``."""
        return Model(*self.network_and_scaler(name, needs_scaler=True))

    def each_network(
        self, names: Sequence[str] | None = None
    ) -> Iterator[tuple[str, Network, Scaler | None]]:
        """Yield ``(name, network, scaler)`` for the named runs, or all runs, loading in batches.

        Runs without weights are skipped. Corrupt runs are skipped with a warning.
        """
        counts_df = self.table("weights", names).groupBy("run_id").count()
        for batch in batch_by_parameter_count(
            counts_df.toLocalIterator(), lambda row: row["count"]
        ):
            run_ids = [row.run_id for row in batch]
            tables = [self.table(table, run_ids) for table in ("weights", "scalers")]
            weights, scalers = (
                dict(list(rows.groupby("run_id")))
                for rows in map_concurrently(self.spark, _collect_model_rows, tables)
            )
            for name in run_ids:
                try:
                    network = _build_network(weights[name], name)
                    scaler = (
                        _build_scaler(scalers[name], name) if name in scalers else None
                    )
                except UnusableDataError as error:
                    log.warning("%s, and is left out", error)
                else:
                    yield name, network, scaler

    def each_model(
        self, names: Sequence[str] | None = None
    ) -> Iterator[tuple[str, Model]]:
        """Yield ``(name, model)`` from ``each_network``; warn and skip if a run has no scaler."""
        for name, network, scaler in self.each_network(names):
            if scaler:
                yield name, Model(network, scaler)
            else:
                log.warning("Model %r has no scaler, and is left out", name)

    def models(self, names: Sequence[str] | None = None) -> dict[str, Model]:
        """Load all valid models, or the named ones. Raise if a named one is missing or invalid."""
        models_by_name = dict(self.each_model(names))
        if missing := [name for name in names or () if name not in models_by_name]:
            raise MissingInputError(
                f"{self.folder} lacks the weights or the scaler of {missing}"
            )
        return models_by_name

    def save(
        self,
        runs: Iterable[Run],
        sweep: str | None = None,
        trained_on: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically upsert trained runs by name.

        ``trained_on`` optionally maps run names to input digests, so jobs can detect stale runs.
        """
        now, digests = utc_now(), trained_on or {}
        rows: dict[str, list[tuple]] = {name: [] for name in STORE_TABLES}
        for run in runs:
            settings = run.settings
            network = run.model.network
            scaler = run.model.scaler
            hyperparams = (
                settings.layers,
                settings.learning_rate,
                settings.epochs,
                settings.optimizer,
            )
            metadata = (
                now,
                run.best_epoch,
                run.stopped_epoch,
                None,
                digests.get(run.name),
            )
            run_rows = {
                "runs": [(sweep, *hyperparams, *metadata)],
                "run_history": [
                    (epoch, *entry, now) for epoch, entry in run.history().items()
                ],
                "weights": zip(*network.positions().values(), network.parameters),
                "scalers": zip(
                    range(run.model.width), scaler.features, scaler.mean, scaler.std
                ),
            }
            for name, table_rows in run_rows.items():
                rows[name].extend((run.name, *row) for row in table_rows)
        self.save_tables(
            {
                name: create_local_df(self.spark, rows[name], TABLES[name]).coalesce(1)
                for name in rows
            }
        )

    def save_tables(
        self, tables: Mapping[str, DataFrame], replace_all: bool = False
    ) -> Report:
        """Publish runs given as DataFrames and return the new version.

        Omitted store tables are written empty, and any extra tables are written alongside them.
        With ``replace_all``, these tables replace the entire store.
        """
        missing = (name for name in STORE_TABLES if name not in tables)
        empty_tables = {
            name: create_local_df(self.spark, [], TABLES[name]) for name in missing
        }
        with self._versions.publish(full=replace_all) as folder:
            written_tables = write_tables({**tables, **empty_tables}, folder)
        log.info("Wrote %s to %s", ", ".join(tables), folder)
        return Report(folder, written_tables)

    def compact(self) -> None:
        """Rewrite the current runs as a single version to speed up reads."""
        self.save_tables(
            {name: self.table(name) for name in STORE_TABLES}, replace_all=True
        )

    def _stored(
        self, name: str, run_ids: Sequence[str] | None
    ) -> tuple[DataFrame, int]:
        """Return a table's rows across all active versions, and the number of those versions."""
        n_versions = len(self._versions.current())
        unversioned_path = table_path(self.folder, name)
        if exists(self.spark, unversioned_path) and not (
            n_versions and self._versions.has_full()
        ):
            df = (
                self.spark.read.schema(TABLES[name])
                .parquet(unversioned_path)
                .selectExpr("*", "'' version")
            )
            if n_versions:
                df = df.union(self._versions.read(name, TABLES[name]))
            n_versions += 1
        else:
            require_path(self.spark, self.folder, "Model store")
            df = self._versions.read(name, TABLES[name])
        if run_ids is not None:
            df = df.where(col("run_id").isin(list(run_ids)))
        return df, n_versions

    def _fetched(self, table: str, name: str, required: bool = True) -> pd.DataFrame:
        rows = _collect_model_rows(self.table(table, [name]))
        if rows.empty and required:
            raise MissingInputError(f"Model {name!r} has no {table} in {self.folder}")
        return rows


def read_start_weights(
    spark: SparkSession, folder: str, sizes: Sequence[int]
) -> Network:
    """Load the untrained network with the given layer sizes from a ``start_weights`` table."""
    shape = "-".join(map(str, sizes))
    rows = _collect_model_rows(
        read_table(spark, folder, "start_weights").where(col("shape") == shape)
    )
    if rows.empty:
        raise MissingInputError(f"{folder} has no start weights of shape {shape}")
    return _build_network(rows, shape)


def build_parameter_table(
    spark: SparkSession, network: Network, **columns: np.ndarray
) -> DataFrame:
    """Build one row per parameter: ``layer``, ``dst``, ``src``, ``weight`` and extra columns."""
    values = {"weight": network.parameters, **columns}
    schema = "layer int, dst int, src int, " + ", ".join(
        f"{name} double" for name in values
    )
    return create_local_df(
        spark, zip(*network.positions().values(), *values.values()), schema
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for the store's timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _collect_model_rows(rows: DataFrame) -> pd.DataFrame:
    """Collect a bounded number of model rows to pandas, raising if over the broadcast limit."""
    table = rows.limit(MAX_PARAMETERS + 1).toArrow()
    check_broadcast_size(table.num_rows)
    return table.to_pandas()


def _build_network(rows: pd.DataFrame, name: str) -> Network:
    key_columns = ["layer", "dst", "src"]
    rows = rows.drop_duplicates(key_columns).sort_values(key_columns)
    layers = rows.groupby("layer")[["src", "dst"]].max() + 1
    sizes = (int(layers["src"].iloc[0]), *map(int, layers["dst"]))
    network = Network(sizes, rows["weight"].to_numpy(float))
    is_complete = all(
        np.array_equal(rows[key], indices)
        for key, indices in network.positions().items()
    )
    if not (is_complete and np.isfinite(network.parameters).all()):
        raise UnusableDataError(f"Model {name!r} has missing or non-finite weights")
    return network


def _build_scaler(rows: pd.DataFrame, name: str) -> Scaler:
    rows = rows.drop_duplicates("pos").sort_values("pos")
    mean = rows["mean"].to_numpy(float)
    std = rows["std"].to_numpy(float)
    if not (np.isfinite([mean, std]).all() and (std > 0).all()):
        raise UnusableDataError(f"Model {name!r} has a scaler with unusable statistics")
    return Scaler(tuple(rows["feature"]), mean, std)

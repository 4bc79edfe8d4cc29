"""Job output storage: published tables, run tracking and the model registry.

Output folder layout:

* ``tables/<name>.csv``: published tables, overwritten by each run;
* ``runs/<job>/<run id>/``: each run's immutable model and diagnostic tables;
* ``run_log/<job>/<run id>.json``: parameters and metrics of each completed run;
* ``models/<model>/``: the run that produced each model version, and the serving version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.csv_files import csv_path, read_csv, write_csv
from tillwise.sources.files import Journal, child_path, list_names, write_json
from tillwise.sources.tables import TableFolder
from tillwise.workspace import make_unique_path, run_concurrently

logger = logging.getLogger(__name__)

OUTPUT_ROOT_SETTING = "spark.tillwise.outputRoot"

_RUN_LOG_SCHEMA = (
    "job string, run_id string, seconds double, "
    "parameters map<string,string>, metrics map<string,double>"
)


class Outputs:
    """Manage the tables, runs and models in an output folder.

    By default, each ``data_dir`` gets its own folder under ``spark.tillwise.outputRoot``, where
    later runs overwrite its tables and resume its streams. If that setting is also unset, results
    are written to a scratch folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, data_dir: str = ""
    ) -> None:
        self.spark = spark
        self.folder = folder or _default_folder(spark, TableFolder.of(data_dir))
        self.tables_folder = self.path("tables")

    def path(self, *names: str) -> str:
        return child_path(self.folder, *names)

    def publish(self, name: str, df: DataFrame) -> None:
        """Write a table as CSV, overwriting any previously published version."""
        write_csv(df, self.tables_folder, name)
        logger.info("Published %s", csv_path(self.tables_folder, name))

    def published(self, name: str, schema: str) -> DataFrame:
        """Read the ``schema`` columns from a published table."""
        return read_csv(
            self.spark, csv_path(self.tables_folder, name), schema, crlf=False
        )

    def start_run(self, job: str) -> JobRun:
        return JobRun(self, job)

    def latest_model_folder(self, job: str) -> str:
        """Return the model folder of the job's latest completed run, ignoring failed runs."""
        log_files = list_names(self.spark, self.path("run_log", job))
        if not log_files:
            raise FileNotFoundError(f"No run of {job} has finished in {self.folder}")
        return self.path("runs", job, log_files[-1].removesuffix(".json"), "model")

    def model_versions(self, model_name: str) -> ModelVersions:
        return ModelVersions(self, model_name)

    def run_log(self) -> DataFrame:
        """Return one row per completed run of any job, for comparing parameters and metrics."""
        reader = self.spark.read.schema(_RUN_LOG_SCHEMA)
        return reader.json(self.path("run_log"), recursiveFileLookup=True)


class JobRun:
    """A single run of a job. Run IDs sort by start time."""

    def __init__(self, outputs: Outputs, job: str) -> None:
        self._outputs = outputs
        self._started = time.monotonic()
        self.job = job
        self.run_id = (
            f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        self.folder = outputs.path("runs", job, self.run_id)
        self.model_folder = child_path(self.folder, "model")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the run folder as Parquet and return a DataFrame over the saved files."""
        path = child_path(self.folder, name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build independent tables concurrently and save each with `keep`."""

        def build_and_save(name: str) -> DataFrame:
            return self.keep(name, builders[name]())

        actions = (partial(build_and_save, name) for name in builders)
        return dict(zip(builders, run_concurrently(self._outputs.spark, actions)))

    def finish(
        self, parameters: Mapping[str, Any], metrics: Mapping[str, float | None]
    ) -> None:
        """Record the completed run in the run log, which also makes its model the latest."""
        record = {
            "job": self.job,
            "run_id": self.run_id,
            "seconds": time.monotonic() - self._started,
            "parameters": _flatten(parameters),
            "metrics": dict(metrics),
        }
        log_folder = self._outputs.path("run_log", self.job)
        write_json(self._outputs.spark, log_folder, f"{self.run_id}.json", record)
        logger.info(
            "%s finished in %.1f s: %s", self.job, record["seconds"], record["metrics"]
        )


class ModelVersions:
    """A registry of a model's versions and serving history, shared across jobs."""

    def __init__(self, outputs: Outputs, model_name: str) -> None:
        self._outputs, self._model = outputs, model_name
        self._versions = Journal(
            outputs.spark, outputs.path("models", model_name, "versions")
        )
        self._service = Journal(
            outputs.spark, outputs.path("models", model_name, "in_service")
        )

    def register(self, run: JobRun) -> int:
        """Register a run's model as the next version and return its version number."""
        return self._versions.append({"job": run.job, "run_id": run.run_id})

    def put_in_service(self, version: int) -> None:
        """Set the serving version. Pass an earlier one to roll back; saved models are unchanged."""
        self._service.append(self.number(version))

    def folder(self, version: int | str = "serving") -> str:
        """Return the model folder for a version."""
        run = self._versions.read(self.number(version))
        return self._outputs.path("runs", run["job"], run["run_id"], "model")

    def number(self, version: int | str = "serving") -> int:
        """Resolve ``latest``, ``serving`` or an explicit number to a registered version number."""
        latest = len(self._versions)
        resolved_version = str(
            {"latest": latest, "serving": self._service.last()}.get(version, version)
        )
        if not (resolved_version.isdecimal() and 1 <= int(resolved_version) <= latest):
            output_folder = self._outputs.folder
            raise FileNotFoundError(
                f"There is no {self._model} version {version!r} in {output_folder}"
            )
        return int(resolved_version)


def _default_folder(spark: SparkSession, table_folder: TableFolder) -> str:
    if root := spark.conf.get(OUTPUT_ROOT_SETTING, None):
        data_path = table_folder.rstrip("/")
        digest = hashlib.sha256(
            repr((data_path, sorted(table_folder.paths.items()))).encode()
        ).hexdigest()
        return child_path(root, f"{data_path.rpartition('/')[2]}-{digest[:12]}")
    folder = make_unique_path(spark, "outputs")
    logger.warning(
        "Results go to the scratch folder %s; set %s.", folder, OUTPUT_ROOT_SETTING
    )
    return folder


def _flatten(parameters: Mapping[str, Any], prefix: str = "") -> dict[str, str]:
    flattened = {}
    for name, value in parameters.items():
        if isinstance(value, Mapping):
            flattened |= _flatten(value, f"{prefix}{name}.")
        else:
            flattened[f"{prefix}{name}"] = str(value)
    return flattened

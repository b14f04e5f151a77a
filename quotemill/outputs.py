"""Job output locations. All settings come from the Spark session or the environment.

``spark.quotemill.output.dir``
    Root output directory. Each job writes its tables, and each service its progress, to a
    subdirectory named after it. If unset, every call uses a new directory under
    ``spark.checkpoint.dir``.
``spark.quotemill.database``
    The database backend: ``jdbc``, the default if a URL is set; ``embedded``, the default
    otherwise, a Derby database in the job's directory that only this process can open; or
    ``catalog``, Parquet files registered in the session's catalog. If nothing is configured and
    tasks cannot open an embedded database, the scrape jobs store their snapshots in the catalog.
``spark.quotemill.jdbc.url``, ``spark.quotemill.jdbc.table``
    The JDBC URL and table name. The table name defaults to the job name.
``spark.quotemill.jdbc.*``
    Any other option of Spark's JDBC source, such as ``user`` or ``numPartitions``.
``QUOTEMILL_JDBC_PASSWORD``
    Environment variable containing the database password.
"""

import logging
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from quotemill import filesystem
from quotemill.sinks.csv_export import csv_table
from quotemill.sinks.dashboard_files import DashboardFiles
from quotemill.sinks.database import (
    CatalogTable,
    DatabaseTable,
    JdbcTable,
    embedded_table,
)
from quotemill.sinks.versioned import (
    DatePartitionedTable,
    SourceUpsertTable,
    VersionedTable,
)
from quotemill.workspace import new_temp_path

OUTPUT_DIR_SETTING = "spark.quotemill.output.dir"
DATABASE_SETTING = "spark.quotemill.database"
DATABASE_KINDS = ("jdbc", "embedded", "catalog")
JDBC_SETTINGS_PREFIX = "spark.quotemill.jdbc."
PASSWORD_ENV_VAR = "QUOTEMILL_JDBC_PASSWORD"

_log = logging.getLogger(__name__)


@dataclass
class Outputs:
    """The output tables of one ``job``, stored under ``folder``."""

    spark: SparkSession
    job: str
    folder: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "Outputs":
        root_dir = spark.conf.get(OUTPUT_DIR_SETTING, None)
        job_dir = f"{root_dir}/{job}" if root_dir else new_temp_path(spark, job)
        return cls(spark, job, filesystem.qualify_path(spark, job_dir))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def daily_table(self, name: str) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(name))

    def source_table(self, name: str) -> SourceUpsertTable:
        return SourceUpsertTable(self.spark, self.path(name))

    @property
    def dashboard_files(self) -> DashboardFiles:
        return DashboardFiles(self.spark, self.path("dashboard_files"))

    @property
    def csv(self) -> VersionedTable:
        return csv_table(self.spark, self.path("csv"))

    @cached_property
    def database(self) -> DatabaseTable:
        """The configured database table. The choice of backend is independent of the Spark master."""
        return self._database("embedded")

    @cached_property
    def snapshot_database(self) -> DatabaseTable:
        """Like ``database``, but defaults to the catalog if tasks cannot open an embedded one."""
        return self._database("embedded" if self._embedded_folder() else "catalog")

    def _embedded_folder(self) -> str | None:
        """Return the embedded database's local directory, or None unless all tasks can open it."""
        db_dir = filesystem.mounted_path(self.spark, self.path("database"))
        return db_dir if filesystem.is_single_process(self.spark) else None

    def _database(self, default_kind: str) -> DatabaseTable:
        options = {
            key.removeprefix(JDBC_SETTINGS_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        table = options.pop("table", self.job)
        kind = self.spark.conf.get(DATABASE_SETTING, "jdbc" if url else default_kind)
        _log.info("table %s is kept in the %s database", table, kind)
        if kind == "catalog":
            return CatalogTable(self.table("database"), "quotemill", table)
        if kind == "jdbc" and url:
            if PASSWORD_ENV_VAR in os.environ:
                options["password"] = os.environ[PASSWORD_ENV_VAR]
            return JdbcTable(self.spark, url, table, options)
        if kind == "embedded" and (db_dir := self._embedded_folder()):
            return embedded_table(self.spark, db_dir, table)
        raise ValueError(
            f"the {kind} database cannot be used here: set {JDBC_SETTINGS_PREFIX}url, "
            f"or set {DATABASE_SETTING} to 'catalog'"
        )

"""Database sinks that support full and per-source overwrites."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.numbers import finite_or_null
from quotemill.operators.joins import skew_join
from quotemill.sinks.versioned import VersionedTable

_log = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3
_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class _Dialect:
    """Connection options to create a missing database, and SQL to swap in a staging table."""

    create_database: Mapping[str, str]
    quote: str
    rename: str
    swap: tuple[str, ...]


_DROP_TABLE_SQL = "DROP TABLE {table}"
_RENAME_TABLE_SQL = "RENAME TABLE {load} TO {table}"
_ALTER_RENAME_SQL = "ALTER TABLE {load} RENAME TO {table}"
# MySQL cannot roll back DDL, but it can rename several tables atomically.
_MYSQL_SWAP_SQL = (
    "RENAME TABLE {table} TO {load}_old, {load} TO {table}",
    "DROP TABLE {load}_old",
)
_MYSQL_DIALECT = _Dialect(
    {"createDatabaseIfNotExist": "true"}, "`", _RENAME_TABLE_SQL, _MYSQL_SWAP_SQL
)
_DERBY_DIALECT = _Dialect(
    {"create": "true"}, '"', _RENAME_TABLE_SQL, (_DROP_TABLE_SQL, _RENAME_TABLE_SQL)
)
# Other servers have no auto-create option, so connecting fails unless the database exists.
_STANDARD_DIALECT = _Dialect(
    {}, '"', _ALTER_RENAME_SQL, (_DROP_TABLE_SQL, _ALTER_RENAME_SQL)
)
_DIALECTS = {
    "mysql": _MYSQL_DIALECT,
    "mariadb": _MYSQL_DIALECT,
    "derby": _DERBY_DIALECT,
}


def _nullify_infinities(df: DataFrame) -> DataFrame:
    """Replace infinities with nulls, since SQL's DOUBLE cannot represent them."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(df[name]) for name in double_columns})


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table. ``options`` are passed to Spark's JDBC source and may contain credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.table.isidentifier():
            raise ValueError(f"not a plain table name: {self.table!r}")

    def exists(self) -> bool:
        with self._transaction() as statement:
            return _table_exists(statement, self.table)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, creating the database if needed; return the row count.

        Rows are loaded into a staging table, indexed by source and then swapped in, so readers
        never see a partial load. ``df`` is evaluated more than once, so it should be materialised.
        """
        with self._loaded(df) as (
            staging_table,
            row_count,
        ), self._transaction() as statement:
            statement.execute(
                f"CREATE INDEX {staging_table}_key ON {staging_table} ({self._key})"
            )
            for sql in self.swap_statements(
                staging_table, _table_exists(statement, self.table)
            ):
                statement.execute(sql)
        _log.info("loaded %d rows into %s", row_count, self.table)
        return row_count

    def replace_sources(self, df: DataFrame, sources_df: DataFrame) -> int:
        """Delete all rows of the sources in ``sources_df`` and insert ``df`` in one transaction."""
        key = self._key
        ids_df = sources_df.select("source_id")
        with self._loaded(df) as (staging_table, row_count), self._loaded(ids_df) as (
            ids_table,
            _,
        ):
            with self._transaction() as statement:
                predicate = f"{key} IN (SELECT {key} FROM {ids_table})"
                statement.execute(f"DELETE FROM {self.table} WHERE {predicate}")
                statement.execute(
                    f"INSERT INTO {self.table} SELECT * FROM {staging_table}"
                )
        _log.info("loaded %d rows into %s", row_count, self.table)
        return row_count

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned by ``source_id``."""
        key = self._key
        with self._transaction() as statement:
            low, high = _fetch_first_row(
                statement, f"SELECT MIN({key}), MAX({key}) FROM {self.table}"
            )
        reader = self.spark.read.format("jdbc").options(**self.connection_options)
        partition_options = {
            "partitionColumn": "source_id",
            "lowerBound": low,
            "upperBound": high,
        }
        return reader.load(url=self.url, dbtable=self.table, **partition_options)

    def swap_statements(self, staging_table: str, table_exists: bool) -> list[str]:
        """Return the SQL statements that replace this table with ``staging_table``."""
        templates = self._dialect.swap if table_exists else [self._dialect.rename]
        return [
            template.format(table=self.table, load=staging_table)
            for template in templates
        ]

    @property
    def connection_options(self) -> dict[str, str]:
        """The defaults merged with the dialect's database creation options and ``options``."""
        return {**_DEFAULT_OPTIONS, **self._dialect.create_database, **self.options}

    @contextmanager
    def _loaded(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Load ``df`` into a new staging table and yield its name and row count.

        The table is dropped on exit unless it was renamed. Losing an executor just after it commits
        duplicates its rows, so the load is retried if the row count does not match.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{self.table}_{uuid.uuid4().hex[:8]}"
            try:
                self._write(_nullify_infinities(df), staging_table)
                with self._transaction() as statement:
                    (row_count,) = _fetch_first_row(
                        statement, f"SELECT COUNT(*) FROM {staging_table}"
                    )
                if row_count == expected_count:
                    yield staging_table, row_count
                    return
                _log.warning(
                    "%d rows arrived in %s instead of %d",
                    row_count,
                    staging_table,
                    expected_count,
                )
            finally:
                with self._transaction() as statement:
                    if _table_exists(statement, staging_table):
                        statement.execute(_DROP_TABLE_SQL.format(table=staging_table))
        raise RuntimeError(
            f"could not load exactly {expected_count} rows into {self.table}"
        )

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").options(**self.connection_options)
        writer.save(url=self.url, dbtable=table)

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _STANDARD_DIALECT)

    @property
    def _key(self) -> str:
        return f"{self._dialect.quote}source_id{self._dialect.quote}"

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.connection_options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _fetch_first_row(statement: JavaObject, sql: str) -> list[int]:
    result = statement.executeQuery(sql)
    result.next()
    values = [
        result.getLong(col + 1) for col in range(result.getMetaData().getColumnCount())
    ]
    result.close()
    return values


def _table_exists(statement: JavaObject, table: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    # getTables treats the name as a LIKE pattern with '_' as a wildcard, so check for an exact match.
    candidates = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), table, None
    )
    found = False
    while not found and candidates.next():
        found = candidates.getString("TABLE_NAME") == table
    candidates.close()
    return found


def embedded_table(spark: SparkSession, db_path: str, table: str) -> JdbcTable:
    """Return a table in a local Derby database at ``db_path``. Only this process can open it."""
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Disable the lock timeout: a large load takes a table lock that other tasks must wait for.
    properties.putIfAbsent("derby.locks.waitTimeout", "-1")
    return JdbcTable(spark, f"jdbc:derby:{db_path}", table)


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog, for clusters that have no relational database."""

    files: VersionedTable
    database: str
    table: str

    def exists(self) -> bool:
        return self.files.current_folder() is not None

    def replace_sources(self, df: DataFrame, sources_df: DataFrame) -> int:
        """Replace all rows of the sources in ``sources_df`` with ``df``, rewriting every file."""
        unchanged_df = skew_join(
            self.files.read(df.schema), sources_df, ["source_id"], "left_anti"
        )
        self.replace(df.unionByName(unchanged_df))
        return df.count()

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as a new version and point the table at it; return the row count."""
        spark = self.files.spark
        table_name = f"{self.database}.{self.table}"
        self.files.publish(_nullify_infinities(df))
        version_dir = self.files.current_folder()
        db_location = _sql_string_literal(self.files.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {db_location}"
        )
        if spark.catalog.tableExists(table_name):
            spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_sql_string_literal(version_dir)}"
            )
        else:
            spark.catalog.createTable(table_name, version_dir, "parquet", df.schema)
        row_count = self.read().count()
        _log.info("loaded %d rows into %s", row_count, table_name)
        return row_count

    def read(self) -> DataFrame:
        return self.files.spark.table(f"{self.database}.{self.table}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


DatabaseTable = JdbcTable | CatalogTable

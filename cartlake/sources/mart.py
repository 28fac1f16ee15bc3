"""JDBC access to the relational data mart that dashboards query."""

import math
import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from threading import RLock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Session settings under this prefix are JDBC options: url, user, password and so on.
CONF_PREFIX = "spark.cartlake.mart."

_MAX_CONNECTIONS = "8"
_MAX_LOAD_ATTEMPTS = 3


class Mart:
    """JDBC client for one database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    Executors load a staging table, which is then swapped in or merged in a single transaction.
    Dashboards therefore never see a partial load, and a failed load leaves the existing rows intact.
    """

    _RENAME = "ALTER TABLE {} RENAME TO {}"

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {"numPartitions": _MAX_CONNECTIONS, **(options or {})}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        # Connections use Spark's own connection factory. JDBCOptions requires a table name, so pass a placeholder.
        self._settings = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                url, "any", spark._jvm.PythonUtils.toScalaMap(self.options)
            )
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.options)

    def replace(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Replace the table. ``key`` names a string column of up to 64 characters that :meth:`upsert` will match on."""
        with self._staging(table) as staging_table:
            self._load(staging_table, df, key)
            drop_statements = [f"DROP TABLE {table}"] if self._has(table) else []
            self._commit(*drop_statements, self._RENAME.format(staging_table, table))

    def upsert(self, table: str, df: DataFrame, key: str) -> None:
        """Insert the rows, replacing existing rows with the same key. This operation is idempotent."""
        quoted_key = self._dialect.quoteIdentifier(key)
        columns = ", ".join(self._dialect.quoteIdentifier(name) for name in df.columns)
        with self._staging(table) as staging_table:
            self._load(staging_table, df, key)
            self._commit(
                f"DELETE FROM {table} WHERE {quoted_key} IN (SELECT {quoted_key} FROM {staging_table})",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                f"DROP TABLE {staging_table}",
            )

    @contextmanager
    def _staging(self, table: str) -> Iterator[str]:
        """Yield a unique staging table name, and drop that table if the load fails."""
        staging_table = f"{table}_{uuid.uuid4().hex[:16]}"
        try:
            yield staging_table
        except Exception:
            if self._has(staging_table):
                self._commit(f"DROP TABLE {staging_table}")
            raise

    def _load(self, staging_table: str, df: DataFrame, key: str | None) -> None:
        """Load ``df`` into a staging table.

        If an executor is lost just after a task commits, the task is retried and inserts duplicate
        rows. The row count is therefore verified, and the load is retried on a mismatch.
        """
        expected_count = df.count()
        type_options = {"createTableColumnTypes": f"{key} VARCHAR(64)"} if key else {}
        for _ in range(_MAX_LOAD_ATTEMPTS):
            with self._turn():
                df.write.jdbc(
                    self.url,
                    staging_table,
                    mode="overwrite",
                    properties={**self.options, **type_options},
                )
            if self._values(f"SELECT COUNT(*) FROM {staging_table}") == [
                str(expected_count)
            ]:
                return
        raise RuntimeError(
            f"{staging_table} does not hold the {expected_count} rows that were sent, so it is not used."
        )

    def _has(self, table: str) -> bool:
        """Check whether the table exists by querying it, the only check that is portable across databases."""
        try:
            self._values(self._dialect.getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True

    def _values(self, query: str) -> list[str]:
        """Run a query and return its first column as strings. Intended for small result sets."""
        with self._turn(), self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            values = []
            while result_set.next():
                values.append(result_set.getString(1))
        return values

    def _commit(self, *statements: str) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        with self._turn(), self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connection(self) -> AbstractContextManager:
        return closing(self._dialect.createConnectionFactory(self._settings).apply(-1))

    def _turn(self) -> AbstractContextManager:
        """Return the lock that serializes access to databases that cannot be used concurrently. A no-op by default."""
        return nullcontext()


class _DerbyMart(Mart):
    """Derby-backed mart. Derby does not support NaN or infinities, so extreme doubles are used as sentinel values."""

    _RENAME = "RENAME TABLE {} TO {}"
    _STAND_INS = (
        (math.nan, sys.float_info.max),
        (math.inf, math.nextafter(sys.float_info.max, 0)),
        (-math.inf, -sys.float_info.max),
    )
    # Derby can deadlock on its system catalog when tables are created, dropped or renamed concurrently.
    _CATALOGUE = RLock()

    def read(self, table: str) -> DataFrame:
        return (
            super()
            .read(table)
            .replace({sentinel: value for value, sentinel in self._STAND_INS})
        )

    def drop_tables(self) -> None:
        """Drop all tables in the current user's schema."""
        query = "SELECT tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid) WHERE schemaname = CURRENT_USER"
        self._commit(*(f"DROP TABLE {name}" for name in self._values(query)))

    def _load(self, staging_table: str, df: DataFrame, key: str | None) -> None:
        super()._load(staging_table, df.replace(dict(self._STAND_INS)), key)

    def _turn(self) -> AbstractContextManager:
        return self._CATALOGUE


@contextmanager
def embedded_mart(spark: SparkSession) -> Iterator[Mart]:
    """Yield a mart in a new schema of an in-memory Derby database, and drop its tables on exit.

    The database is only visible to this process, so it is intended for local mode.
    """
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    mart = _DerbyMart(
        spark, f"jdbc:derby:memory:cartlake;create=true;user=mart{uuid.uuid4().hex}"
    )
    try:
        yield mart
    finally:
        mart.drop_tables()


def get_configured_mart(spark: SparkSession, url: str | None = None) -> Mart | None:
    """Build a mart from ``url`` and the session's ``spark.cartlake.mart.*`` settings. Return None if no URL is set."""
    settings = spark.conf.getAll.items()
    options = {
        name.removeprefix(CONF_PREFIX): value
        for name, value in settings
        if name.startswith(CONF_PREFIX)
    }
    configured_url = options.pop("url", None)
    if not (url := url or configured_url):
        return None
    return (_DerbyMart if url.startswith("jdbc:derby:") else Mart)(spark, url, options)


def open_mart(spark: SparkSession) -> AbstractContextManager[Mart]:
    """Return a context manager for the configured mart, falling back to an embedded one."""
    mart = get_configured_mart(spark)
    return nullcontext(mart) if mart else embedded_mart(spark)

"""JDBC connection settings, SQL dialects and execution of statements that return no rows."""

import importlib
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession, is_remote

from nestflow.scratch import new_folder
from nestflow.session import runs_in_one_process
from nestflow.storage import locate

JDBC_SETTINGS = "spark.nestflow.jdbc"
JDBC_URL_SETTING = f"{JDBC_SETTINGS}.url"
_EMBEDDED_URL_SETTING = "spark.nestflow.embeddedDatabase"

# Spark JDBC options that can be set alongside the URL. numPartitions caps concurrent connections.
JDBC_OPTIONS = ("user", "password", "driver", "numPartitions")


class SqlError(RuntimeError):
    """Raised when the database is unreachable or a statement fails."""


@dataclass(frozen=True)
class Dialect:
    """Database-specific syntax and types for the SQL that this library generates.

    ``distribution`` is the CREATE TABLE suffix that distributes rows across ``buckets`` by a
    non-unique ``key``. Databases that support it sort by that key instead of using indexes.
    """

    quote_mark: str = '"'
    if_absent: str = "IF NOT EXISTS"
    already_exists_states: tuple[str, ...] = ()
    text_type: str = "TEXT"
    bounded_text_type: str = "VARCHAR"
    units_per_character: int = 1
    compares_text: bool = True
    distribution: str = ""
    clearing: str = "DELETE FROM"


_DIALECTS = {
    "mysql": Dialect(quote_mark="`", text_type="LONGTEXT"),
    "mariadb": Dialect(quote_mark="`", text_type="LONGTEXT"),
    # OLAP databases that use the MySQL wire protocol.
    "distributed_mysql": Dialect(
        quote_mark="`",
        text_type="STRING",
        units_per_character=4,
        distribution="DUPLICATE KEY({key}) DISTRIBUTED BY HASH({key}) BUCKETS {buckets:d}",
        clearing="TRUNCATE TABLE",
    ),
    # Spark binds null strings as CLOBs for Derby, which VARCHAR columns reject. CLOBs cannot be
    # compared, and their length is measured in UTF-16 code units.
    "derby": Dialect(
        if_absent="",
        already_exists_states=("X0Y32", "X0Y68"),
        text_type="CLOB",
        bounded_text_type="CLOB",
        units_per_character=2,
        compares_text=False,
    ),
}


@dataclass(frozen=True)
class SqlDatabase:
    """A database defined by a JDBC URL and Spark JDBC options such as ``user`` and ``password``.

    Spark's JDBC source only reads and writes rows, so other statements use a connection in the
    driver JVM. Spark Connect clients have no JVM and pass ``open_client`` to use DB-API instead.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    custom_dialect: Dialect | None = None
    open_client: Callable[[], Any] | None = field(default=None, repr=False)

    @property
    def dialect(self) -> Dialect:
        """The custom dialect if set, otherwise the dialect inferred from the URL."""
        return self.custom_dialect or _DIALECTS.get(self.url.split(":")[1], Dialect())

    def quote(self, name: str) -> str:
        """Quote a column, ``table`` or ``database.table`` identifier for this dialect."""
        quote = self.dialect.quote_mark
        return ".".join(
            quote + part.replace(quote, quote * 2) + quote for part in name.split(".")
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        if self.open_client is None:
            self._execute_in_jvm(spark, statements)
            return
        try:
            with closing(self.open_client()) as connection:
                cursor = connection.cursor()
                for statement in statements:
                    cursor.execute(statement)
                connection.commit()
        except Exception as error:
            raise SqlError(str(error)) from error

    def _execute_in_jvm(self, spark: SparkSession, statements: Sequence[str]) -> None:
        if is_remote():
            raise RuntimeError(
                f"A remote session has no JVM; set {JDBC_SETTINGS}.client"
            )
        try:
            with closing(self._connect(spark)) as connection:
                connection.setAutoCommit(False)
                try:
                    for statement in statements:
                        connection.createStatement().executeUpdate(statement)
                except Py4JJavaError:
                    connection.rollback()
                    raise
                connection.commit()
        except Py4JJavaError as error:
            cause = error.java_exception
            if "getSQLState" not in dir(cause):
                raise
            if cause.getSQLState() not in self.dialect.already_exists_states:
                raise SqlError(cause.getMessage()) from error

    def _connect(self, spark: SparkSession):
        java = spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        driver_class = self.options.get("driver")
        if driver_class is None:
            return java.sql.DriverManager.getConnection(self.url, properties)
        # A JDBC driver added with --packages is only visible to the session's class loader.
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            class_loader.loadClass(driver_class)
            .newInstance()
            .connect(self.url, properties)
        )


def _open_client(module: str, url: str, options: Mapping[str, str]) -> Any:
    """Connect to the database at a JDBC URL using the given DB-API module."""
    parsed_url = urlsplit(url.removeprefix("jdbc:"))
    params = {
        "host": parsed_url.hostname,
        "port": parsed_url.port,
        "database": (
            parsed_url.path.removeprefix("/") if parsed_url.netloc else parsed_url.path
        ),
        "user": options.get("user"),
        "password": options.get("password"),
    }
    connect_kwargs = {name: value for name, value in params.items() if value}
    return importlib.import_module(module).connect(**connect_kwargs)


def get_external_database(spark: SparkSession) -> SqlDatabase:
    """The database that ``spark.nestflow.jdbc.url`` and the settings beside it name.

    Among those, ``dialect`` overrides the one that the URL implies, and ``client`` names the DB-API
    module through which a session without a JVM runs its statements.
    """

    def get_setting(name: str) -> str | None:
        return spark.conf.get(f"{JDBC_SETTINGS}.{name}", None)

    url, dialect, client_module = map(get_setting, ("url", "dialect", "client"))
    if url is None:
        raise RuntimeError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    if dialect and dialect not in _DIALECTS:
        raise ValueError(
            f"{JDBC_SETTINGS}.dialect must be one of {', '.join(_DIALECTS)}"
        )
    options = {
        name: value for name in JDBC_OPTIONS if (value := get_setting(name)) is not None
    }
    open_client = (
        partial(_open_client, client_module, url, options) if client_module else None
    )
    return SqlDatabase(url, options, _DIALECTS.get(dialect), open_client)


def get_configured_database(spark: SparkSession) -> SqlDatabase:
    """Return :func:`get_external_database`, or fall back to embedded Derby in the shared directory.

    Other processes cannot access an embedded database, so only single-process sessions fall back.
    """
    if spark.conf.get(JDBC_URL_SETTING, None) or not runs_in_one_process(spark):
        return get_external_database(spark)
    if spark.conf.get(_EMBEDDED_URL_SETTING, None) is None:
        scheme, _, db_path = (
            locate(spark, new_folder(spark, "database")).qualified().partition(":")
        )
        if scheme != "file":
            return get_external_database(spark)
        spark.conf.set(_EMBEDDED_URL_SETTING, f"jdbc:derby:{db_path};create=true")
    return SqlDatabase(spark.conf.get(_EMBEDDED_URL_SETTING))

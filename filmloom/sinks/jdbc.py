"""Run SQL statements in a single database transaction, which Spark's JDBC writer cannot do."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class StatementExecutor:
    """Executes statements on an open connection, binding ``params`` to ``?`` placeholders."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *params: str | int) -> int:
        """Execute a DML or DDL statement and return the number of affected rows."""
        with closing(self._prepared(sql, params)) as statement:
            return statement.executeLargeUpdate()

    def count(self, sql: str, *params: str | int) -> int:
        """Execute a scalar query and return its integer result."""
        with closing(self._prepared(sql, params)) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def _prepared(self, sql: str, params: tuple):
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, 1):
            (statement.setString if isinstance(value, str) else statement.setLong)(
                index, value
            )
        return statement


class Dialect:
    """Wraps Spark's JDBC dialect for connections, identifier quoting and column definitions."""

    def __init__(self, spark: SparkSession, options: Mapping[str, object]):
        self._spark, self._jvm = spark, spark._jvm
        self._options = {key: str(value) for key, value in options.items()}
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            options["url"]
        )
        self._source = self._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def column_definitions(self, schema: StructType) -> str:
        jvm_schema = self._spark._jsparkSession.parseDataType(
            schema.toNullable().json()
        )
        no_overrides = self._jvm.scala.Option.empty()
        return self._source.JdbcUtils.schemaString(
            self._dialect, jvm_schema, False, no_overrides
        )

    @contextmanager
    def transaction(self) -> Iterator[StatementExecutor]:
        """Open a transaction that commits if the block succeeds and rolls back otherwise."""
        scala_options = self._jvm.PythonUtils.toScalaMap(self._options)
        options = self._source.JDBCOptions(
            self._options["url"], "unused", scala_options
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield StatementExecutor(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

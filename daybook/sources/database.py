"""Publish to a relational database over JDBC.

Executors load the new rows into a staging table in parallel. A single database transaction then
soft-deletes the old date window, inserts the staged rows and purges all soft-deleted rows. If any
step fails, the transaction rolls back and the table is unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StringType, StructType

from daybook.session import materialize
from daybook.sources.published import PublishScope, mark_current


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings.

    ``properties`` are passed to JDBC unchanged (``user``, ``password``, etc.). ``text_type``
    overrides the SQL type of string columns in created tables, for databases that cannot compare
    values of Spark's default type. ``max_connections`` limits concurrent read or write tasks.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str | None = None
    max_connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return settings for a new in-memory Derby database for testing. No port is opened.

        Only local mode is supported, because executors in other processes cannot connect to it.
        """
        if not spark._jsc.isLocal():
            raise ValueError(
                "on a cluster, pass a database that the executors can reach"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", null_stream_method
        )
        return cls(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            text_type="VARCHAR(32672)",
        )


class DatabaseTable:
    """A published table in a relational database, created on first write if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: StructType
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all rows, including the ``latest`` flag, in parallel partitions by date range."""
        reader = self.spark.read.format("jdbc").options(**self._options(self.name))
        df = reader.load()
        with self._transaction() as sql:
            date_col = sql.quote("date")
            min_date, max_date = sql.first_row(
                f"SELECT MIN({date_col}), MAX({date_col}) FROM {self.name}"
            )
        if min_date != max_date:
            df = reader.load(
                partitionColumn="date", lowerBound=min_date, upperBound=max_date
            )
        return df.select(
            [col(column.name).cast(column.dataType) for column in self.schema]
        )

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, preserving its ``latest`` flags."""
        with self._staged(df) as staging_table, self._transaction() as sql:
            sql.execute(f"DELETE FROM {self.name}")
            self._append(sql, staging_table)

    def publish(self, df: DataFrame, scopes: Sequence[PublishScope]) -> None:
        """Atomically replace the rows in ``scopes`` with ``df`` and purge soft-deleted rows."""
        with self._staged(
            mark_current(df)
        ) as staging_table, self._transaction() as sql:
            for scope in scopes:
                self._flag(sql, scope)
            self._append(sql, staging_table)
            sql.execute(f"DELETE FROM {self.name} WHERE {sql.quote('latest')} = 0")

    def _flag(self, sql: _SqlExecutor, scope: PublishScope) -> None:
        condition = f"{sql.quote('date')} BETWEEN ? AND ?"
        params = [scope.dates.start, scope.dates.end]
        if scope.duration is not None:
            condition += f" AND {sql.quote('duration')} = ?"
            params.append(scope.duration)
        sql.execute(
            f"UPDATE {self.name} SET {sql.quote('latest')} = 0 WHERE {condition}",
            params,
        )

    def _append(self, sql: _SqlExecutor, staging_table: str) -> None:
        columns = ", ".join(map(sql.quote, self.schema.names))
        sql.execute(
            f"INSERT INTO {self.name} ({columns}) "
            f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table, yield its name and drop it on exit."""
        staging_table = f"{self.name}_new_{uuid.uuid4().hex[:12]}"
        df = df.select(*self.schema.names)
        staging_df = _with_row_ids(df)
        self._save(df.limit(0), self.name, "ignore")
        self._save(staging_df.limit(0), staging_table, "error")
        try:
            self._save(staging_df, staging_table, "append")
            yield staging_table
        finally:
            with self._transaction() as sql:
                sql.execute(f"DROP TABLE {staging_table}")

    def _options(self, table: str) -> dict[str, object]:
        return {
            **self.database.properties,
            "url": self.database.url,
            "dbtable": table,
            "numPartitions": self.database.max_connections,
            "batchsize": self.database.batch_size,
            "fetchsize": self.database.batch_size,
        }

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        options = self._options(table)
        if text_type := self.database.text_type:
            string_cols = [
                column.name for column in df.schema if column.dataType == StringType()
            ]
            options["createTableColumnTypes"] = ", ".join(
                f"{name} {text_type}" for name in string_cols
            )
        df.write.save(format="jdbc", mode=mode, **options)

    @contextmanager
    def _transaction(self) -> Iterator[_SqlExecutor]:
        """Run the block in a transaction. Spark must already have loaded the JDBC driver."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.database.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield _SqlExecutor(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and checkpoint the result so IDs are stable across retries.

    A task retried after committing inserts its rows twice, so the staging table is deduplicated
    with DISTINCT. The ID prevents this from also dropping legitimate duplicates, or rows that
    differ in case or padding but compare equal under the database's collation. The checkpoint also
    lets the whole cluster compute the rows before the few JDBC writer tasks load them.
    """
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


class _SqlExecutor:
    """Executes SQL statements on an open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def quote(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    def execute(self, sql: str, params: Sequence[object] = ()) -> None:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, start=1):
                statement.setObject(index, value)
            statement.executeUpdate()

    def first_row(self, sql: str) -> list[str | None]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            column_count = result_set.getMetaData().getColumnCount()
            return [result_set.getString(index) for index in range(1, column_count + 1)]

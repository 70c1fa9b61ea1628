"""Append to, merge into and read from relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.parsing import is_finite
from barsmith.schemas import DOUBLE, STRING, Table
from barsmith.sources.paths import unique_name
from barsmith.sources.tables import create_dataframe

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.barsmith.jdbc."

_MAX_LOAD_ATTEMPTS = 3

# Derby ignores trailing spaces in comparisons, so this is appended to strings that end in a space.
# On its own it is the null sentinel in staging tables, since Spark cannot write a null VARCHAR to Derby.
_STRING_TERMINATOR = "\x03"


@dataclass(frozen=True)
class MergeSpec:
    """An upsert of ``rows``, which must be unique on ``keys``, into the table ``name``.

    ``update`` defaults to all non-key columns. Keys in ``nullable`` use null-safe equality.
    """

    name: str
    rows: DataFrame
    keys: Sequence[str]
    update: Sequence[str] | None = None
    nullable: Sequence[str] = ()

    def statement(self, source_table: str, columns: Sequence[str]) -> str:
        """Build a standard SQL ``MERGE`` from ``source_table`` that skips unchanged rows."""

        def build_equality(column: str, null_safe: bool = True) -> str:
            null_clause = (
                f' OR t."{column}" IS NULL AND s."{column}" IS NULL'
                if null_safe
                else ""
            )
            return f'(t."{column}" = s."{column}"{null_clause})'

        non_key_columns = [column for column in columns if column not in self.keys]
        join_condition = " AND ".join(
            build_equality(key, key in self.nullable) for key in self.keys
        )
        sql = f"MERGE INTO {self.name} t USING {source_table} s ON {join_condition}"
        if update_columns := non_key_columns if self.update is None else self.update:
            change_condition = f"CASE WHEN {' AND '.join(map(build_equality, update_columns))} THEN 0 ELSE 1 END = 1"
            assignments = ", ".join(
                f'"{column}" = s."{column}"' for column in update_columns
            )
            sql += f" WHEN MATCHED AND {change_condition} THEN UPDATE SET {assignments}"
        values = _format_column_list(columns, "s.")
        return f"{sql} WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({values})"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options, such as ``user`` and ``password``."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database that ``spark.barsmith.jdbc.url`` names; sibling settings are its options."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database. It is process-local, so a cluster cannot use it."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Additional writers would only contend for Derby's latches.
        return cls(
            f"jdbc:derby:memory:{unique_name('barsmith')};create=true", connections=2
        )

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        with self._transaction(spark) as execute:
            execute(f"CREATE SCHEMA {schema}")

    def ensure_table(
        self,
        spark: SparkSession,
        table_name: str,
        table: Table,
        primary_key: Sequence[str] = (),
    ) -> None:
        """Create ``table_name`` with the schema of ``table`` if it does not exist."""
        self._ensure(
            table_name, self._storable(create_dataframe(spark, table, [])), primary_key
        )

    def append(self, df: DataFrame | None, table_name: str) -> int:
        """Append ``df`` atomically, creating the table if needed, and return the row count."""
        row_count = 0 if df is None else df.count()
        if not row_count:
            return 0
        df = self._storable(df)
        self._ensure(table_name, df)
        spark = df.sparkSession
        columns = _format_column_list(df.columns)
        with self._staged(
            df, table_name, row_count
        ) as staging_table, self._transaction(spark) as execute:
            return execute(
                f"INSERT INTO {table_name} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    def merge(self, spark: SparkSession, specs: Sequence[MergeSpec]) -> list[int]:
        """Run all merges in one transaction and return the affected row count of each."""
        statements = []
        with ExitStack() as stack:
            for spec in specs:
                df = self._storable(spec.rows)
                staging_table = stack.enter_context(
                    self._staged(df, spec.name, df.count())
                )
                statements.append(spec.statement(staging_table, df.columns))
            with self._transaction(spark) as execute:
                return [execute(statement) for statement in statements]

    def read(
        self,
        spark: SparkSession,
        table_name: str,
        table: Table,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names a date or numeric partition column."""

        def read_jdbc(relation: str, **options) -> DataFrame:
            return (
                spark.read.format("jdbc")
                .options(**self._options(relation) | options)
                .load()
            )

        df = read_jdbc(table_name)
        if split_by:
            bounds_query = f'(SELECT MIN("{split_by}") AS lo, MAX("{split_by}") AS hi FROM {table_name}) bounds'
            lower, upper = read_jdbc(bounds_query).first()
            if lower != upper:
                df = read_jdbc(
                    table_name,
                    partitionColumn=split_by,
                    lowerBound=lower,
                    upperBound=upper,
                )
        if self._is_derby:
            df = _strip_string_terminators(_decode_special_doubles(df))
        return df.to(table.schema)

    def _ensure(
        self, table_name: str, df: DataFrame, primary_key: Sequence[str] = ()
    ) -> None:
        with self._connect(df.sparkSession) as connection:
            try:
                statement = connection.createStatement()
                statement.executeQuery(
                    f"SELECT 1 FROM {table_name} WHERE 1 = 0"
                ).close()
                return
            except Py4JJavaError:
                logger.debug("creating %s", table_name)
        sql_types = {
            STRING: "VARCHAR(32672)" if self._is_derby else "TEXT",
            DOUBLE: "DOUBLE PRECISION",
        }
        definitions = [
            f'"{column.name}" {sql_types.get(column.dataType, column.dataType.simpleString())}'
            + " NOT NULL" * (column.name in primary_key)
            for column in df.schema
        ]
        if primary_key:
            definitions.append(f"PRIMARY KEY ({_format_column_list(primary_key)})")
        with self._transaction(df.sparkSession) as execute:
            execute(f"CREATE TABLE {table_name} ({', '.join(definitions)})")

    @contextmanager
    def _staged(
        self, df: DataFrame, table_name: str, expected_count: int
    ) -> Iterator[str]:
        """Yield a temporary staging table for ``table_name`` with exactly ``expected_count`` rows.

        Tasks commit independently, and a task is retried if its executor is lost just after the commit.
        Tasks therefore never write to the target table, and staging is retried on a row count mismatch.
        """
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{table_name}_{uuid.uuid4().hex[:12]}"
            self._ensure(staging_table, df)
            try:
                self._write(df, staging_table, "append")
                if self._count(df.sparkSession, staging_table) == expected_count:
                    with self._transaction(df.sparkSession) as execute:
                        for column in _string_columns(df) if self._is_derby else []:
                            is_null_sentinel = (
                                f""""{column}" = '{_STRING_TERMINATOR}'"""
                            )
                            execute(
                                f'UPDATE {staging_table} SET "{column}" = NULL WHERE {is_null_sentinel}'
                            )
                    yield staging_table
                    return
            finally:
                with self._transaction(df.sparkSession) as execute:
                    execute(f"DROP TABLE {staging_table}")
            logger.warning(
                "%s: a repeated task spoiled the staging table; loading again",
                table_name,
            )
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {table_name}"
        )

    def _count(self, spark: SparkSession, table_name: str) -> int:
        with self._connect(spark) as connection:
            statement = connection.createStatement()
            with closing(
                statement.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
            ) as result:
                result.next()
                return result.getLong(1)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL and returns the affected row count. Commit on success."""
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                yield lambda sql: connection.createStatement().executeLargeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self, spark: SparkSession) -> closing:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._options(table_name)).mode(mode).save()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _storable(self, df: DataFrame) -> DataFrame:
        return (
            _add_string_terminators(_encode_special_doubles(df))
            if self._is_derby
            else df
        )

    def _options(self, relation: str) -> dict:
        return {
            "numPartitions": self.connections,
            "batchsize": 5000,
            "fetchsize": 5000,
            # Derby compares strings differently from Spark and cannot compare CLOB columns.
            "pushDownPredicate": not self._is_derby,
            **self.options,
            "url": self.url,
            "dbtable": relation,
        }


def _format_column_list(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{column}"' for column in columns)


def _string_columns(df: DataFrame) -> list[str]:
    return [column.name for column in df.schema if column.dataType == STRING]


def _add_string_terminators(df: DataFrame) -> DataFrame:
    def add_terminator(name: str) -> Column:
        return F.nvl(
            F.regexp_replace(
                name, f"(?<=[ {_STRING_TERMINATOR}])\\z", _STRING_TERMINATOR
            ),
            F.lit(_STRING_TERMINATOR),
        )

    return df.withColumns({name: add_terminator(name) for name in _string_columns(df)})


def _strip_string_terminators(df: DataFrame) -> DataFrame:
    pattern = f"{_STRING_TERMINATOR}\\z"
    return df.withColumns(
        {name: F.regexp_replace(name, pattern, "") for name in _string_columns(df)}
    )


def _double_columns(df: DataFrame) -> list[str]:
    return [column.name for column in df.schema if column.dataType == DOUBLE]


def _encode_special_doubles(df: DataFrame) -> DataFrame:
    """Move infinities, NaN and negative zero, which Derby cannot store, into one string column."""

    def is_storable(name: str) -> Column:
        value = F.col(name)
        return is_finite(value) & ((value != 0) | (value.cast("string") == "0.0"))

    columns = _double_columns(df)
    entries = (
        F.when(~is_storable(name), F.concat(F.lit(f"{name}:"), name))
        for name in columns
    )
    encoded_df = df.withColumn(
        "special_doubles", F.nullif(F.concat_ws(",", *entries), F.lit(""))
    )
    return encoded_df.withColumns(
        {name: F.when(is_storable(name), F.col(name)) for name in columns}
    )


def _decode_special_doubles(df: DataFrame) -> DataFrame:
    if "special_doubles" not in df.columns:
        return df
    special_values = F.str_to_map("special_doubles").cast("map<string,double>")
    return df.withColumns(
        {name: F.coalesce(name, special_values[name]) for name in _double_columns(df)}
    )

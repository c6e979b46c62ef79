"""JDBC source and sink with atomic appends and parallel full-table reads."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

JDBC_CONFIG_PREFIX = "spark.salesmart.jdbc."
MAX_STAGING_ATTEMPTS = 3


def quoted_name(name: str) -> str:
    """Quote a table or column name as an ANSI SQL identifier, preserving case and spaces."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL and Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` limits how many tasks access the database concurrently. Table names are passed
    through as SQL, so they may be schema-qualified and must be quoted if the database requires it.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database at ``spark.salesmart.jdbc.url``, with the sibling settings as options."""
        options = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = options.pop("connections", cls.connections)
        return cls(url, options, int(connections))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically by column position, creating the table from their schema if needed.

        Each task commits independently and may commit twice if its executor is lost. Tasks therefore
        write to a staging table, which is copied in one statement after its row count is verified.
        """
        spark = df.sparkSession
        self._write(df.limit(0), table, "ignore")
        target_columns = self._read(spark, table).columns
        if len(df.columns) > len(target_columns):
            raise ValueError(
                f"{len(df.columns)} columns do not fit the {len(target_columns)} of {table}"
            )
        insert_columns = ", ".join(map(quoted_name, target_columns[: len(df.columns)]))

        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:16]}"
            self._write(df.limit(0), staging_table, "error")
            try:
                self._write(df, staging_table, "append")
                (staged_count,) = self._read(
                    spark, f"(SELECT COUNT(*) AS n FROM {staging_table}) c"
                ).first()
                if staged_count == expected_count:
                    self._execute(
                        spark,
                        f"INSERT INTO {table} ({insert_columns}) SELECT * FROM {staging_table}",
                    )
                    return
            finally:
                self._execute(spark, f"DROP TABLE {staging_table}")
        raise RuntimeError(f"Could not stage exactly {expected_count} rows for {table}")

    def read(
        self, spark: SparkSession, table: str, partition_expr: str | None = None
    ) -> DataFrame:
        """Read a full table over parallel connections, returning each row exactly once.

        Rows are partitioned by ``partition_expr`` modulo the number of connections. It must be an
        integer expression in the database's SQL dialect, ideally a key or a hash. Landed tables
        have neither, so it defaults to the total length of the string columns.
        """
        if partition_expr is None:
            string_columns = [
                name
                for name, dtype in self._read(spark, table).dtypes
                if dtype == "string"
            ]
            length_exprs = (
                f"COALESCE(LENGTH({quoted_name(name)}), 0)" for name in string_columns
            )
            partition_expr = " + ".join(length_exprs) or "0"
        bucket_expr = f"ABS(MOD(COALESCE({partition_expr}, 0), {self.connections}))"
        return self._read(
            spark, table, [f"{bucket_expr} = {n}" for n in range(self.connections)]
        )

    def read_ranges(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a table range-partitioned on a numeric, date or timestamp column, including nulls.

        Prefer this to ``read`` when the column is indexed, as it avoids a full scan per connection.
        """
        bounds_query = f"(SELECT MIN({quoted_name(key)}) AS a, MAX({quoted_name(key)}) AS b FROM {table}) e"
        lower_bound, upper_bound = self._read(spark, bounds_query).first()
        if lower_bound is None:
            return self.read(spark, table)
        bounds = {"lowerBound": str(lower_bound), "upperBound": str(upper_bound)}
        reader = spark.read.options(
            partitionColumn=key, numPartitions=self.connections, **bounds
        )
        return reader.jdbc(self.url, table, properties=self._read_options)

    def schema_tables(self, spark: SparkSession, schema: str) -> dict[str, DataFrame]:
        """Return all tables in a schema, keyed by name. The schema name must match exactly."""
        table_names = []
        with self._connect(spark) as connection:
            result_set = connection.getMetaData().getTables(None, schema, "%", None)
            while result_set.next():
                schema_name, table_type = map(
                    result_set.getString, ("TABLE_SCHEM", "TABLE_TYPE")
                )
                if schema_name == schema and table_type == "TABLE":
                    table_names.append(result_set.getString("TABLE_NAME"))
        return {
            name: self.read(spark, f"{quoted_name(schema)}.{quoted_name(name)}")
            for name in table_names
        }

    @property
    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.options}

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._read_options
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, properties)

    def _connect(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        with self._connect(spark) as connection:
            connection.createStatement().executeUpdate(statement)


def create_embedded_database(spark: SparkSession, name: str) -> Database:
    """Create an in-memory Derby database for testing. Only tasks in this JVM can access it."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Executors cannot reach an embedded database; "
            f"set {JDBC_CONFIG_PREFIX}url to a shared one."
        )
    return Database(f"jdbc:derby:memory:{name};create=true")

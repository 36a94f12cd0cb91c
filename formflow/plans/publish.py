"""Publish loaded facts to a relational database and import database tables into the warehouse."""

from __future__ import annotations

import dataclasses
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.figures import filter_success_files
from formflow.operators.forms import BALANCE, Form
from formflow.sources.tables import read_tables
from formflow.storage.database import storable, with_lengths
from formflow.storage.targets import DatabaseTable, LoadReport
from formflow.storage.warehouse import Commit, Warehouse, append

JDBC_SETTINGS = "spark.formflow.jdbc."


def configured_database(spark: SparkSession, table: str) -> DatabaseTable:
    """Return a table in the database at ``spark.formflow.jdbc.url``. Other keys under that prefix become JDBC options."""
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(JDBC_SETTINGS): value
        for key, value in settings
        if key.startswith(JDBC_SETTINGS)
    }
    if "url" not in options:
        raise ValueError(
            f"Set {JDBC_SETTINGS}url to a database that all executors can reach."
        )
    return DatabaseTable(options.pop("url"), table, options)


def trial_database(spark: SparkSession, table: str) -> DatabaseTable:
    """Return a table in a new in-memory Derby database, which opens no port and is only visible to this process."""
    # Prevent Derby from creating a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    database = DatabaseTable(
        f"jdbc:derby:memory:trial{uuid.uuid4().hex};create=true", table
    )
    # Large pages speed up loads. Large inserts lock the table, so disable the lock timeout to let other tasks wait.
    for name, value in {"storage.pageSize": 32768, "locks.waitTimeout": -1}.items():
        database.execute(
            spark,
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.{name}', '{value}')",
        )
    return database


def publish_facts(
    form: Form, facts: DataFrame, registry: DataFrame, target: DatabaseTable
) -> LoadReport:
    """Append all of a form's facts from files with status Success. See ``plans.delivery`` for incremental loads."""
    success_file_ids = filter_success_files(registry).selectExpr(
        f"id AS {form.file_column}"
    )
    output_df = storable(facts).join(success_file_ids, form.file_column, "left_semi")
    # Inserts are the bottleneck, so repartition evenly across the connections.
    return with_lengths(target, output_df).append(
        output_df.repartition(target.connections)
    )


def import_table(warehouse: Warehouse, table: str, database: DatabaseTable) -> Commit:
    """Append a database table to the warehouse table with the same columns, e.g. when migrating from a database.

    The read is partitioned on the warehouse table's first column if it is an ID. The year column may be named 'jähr'.
    """
    first_column, first_type = warehouse.read(table).dtypes[0]
    database = dataclasses.replace(
        database, options={"preferTimestampNTZ": "true", **database.options}
    )
    source_df = database.read(
        warehouse.spark, split_by=first_column if first_type == "bigint" else None
    )
    return warehouse.commit(append(table, source_df.withColumnRenamed("jähr", "jahr")))


def publish_to_database(
    spark: SparkSession, data_dir: str, database: DatabaseTable | None = None
) -> DataFrame:
    """Publish the balance history and return a summary of the target table by file and year.

    ``database`` defaults to the configured database. In local mode, in-memory Derby is used if none is configured.
    """
    if database is None:
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        use_in_memory_db = is_local_mode and not spark.conf.get(
            f"{JDBC_SETTINGS}url", None
        )
        database = (trial_database if use_in_memory_db else configured_database)(
            spark, "monthly_balance"
        )
    publish_facts(
        BALANCE, *read_tables(spark, data_dir, BALANCE.table, "file_registry"), database
    )
    return (
        database.read(spark, split_by="file_data_id")
        .groupBy("file_data_id", "jahr")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(value_data) AS value_count"),
            F.expr("min(value_data) AS min_value"),
            F.expr("max(value_data) AS max_value"),
        )
    )

"""Resolve a JDBC URL or folder path to a load target."""

import os

from pyspark.sql import SparkSession

from filmloom.sinks.database import Database, DatabaseLoad
from filmloom.sinks.warehouse import Transaction, Warehouse

# Read credentials from the environment to keep them out of process lists and job history.
CREDENTIAL_ENV_VARS = {"user": "FILMLOOM_DB_USER", "password": "FILMLOOM_DB_PASSWORD"}

Target = Warehouse | Database
TargetTransaction = Transaction | DatabaseLoad


def open_target(spark: SparkSession, uri: str) -> Target:
    """Return a Database for a JDBC URL, or a Warehouse for any other path."""
    if not uri.startswith("jdbc:"):
        return Warehouse(spark, uri)
    credentials = {
        key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
    }
    return Database(
        spark, uri, {key: value for key, value in credentials.items() if value}
    )

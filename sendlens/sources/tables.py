"""Readers for the send log, the leads and the sender registry.

Each reader takes a location (any path Spark can read: a file, a folder of part files or a
partitioned folder) and applies the explicit schema, so a column that drifts upstream fails
loudly instead of being re-typed silently.  ``read_source_tables`` reads the three tables
from one folder that holds ``email_send_events.parquet``, ``leads.parquet`` and
``sender_accounts.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import LEADS_SCHEMA, SEND_LOG_SCHEMA, SENDER_ACCOUNTS_SCHEMA

SEND_LOG_TABLE = "email_send_events"
LEADS_TABLE = "leads"
SENDER_ACCOUNTS_TABLE = "sender_accounts"


def read_sends(spark: SparkSession, location: str) -> DataFrame:
    """The send log: one row per synced state of a send."""
    return spark.read.schema(SEND_LOG_SCHEMA).parquet(location)


def read_leads(spark: SparkSession, location: str) -> DataFrame:
    """Lead metadata: one row per lead."""
    return spark.read.schema(LEADS_SCHEMA).parquet(location)


def read_sender_accounts(spark: SparkSession, location: str) -> DataFrame:
    """The sender registry: one row per mailbox."""
    return spark.read.schema(SENDER_ACCOUNTS_SCHEMA).parquet(location)


@dataclass(frozen=True)
class SourceTables:
    """The three inputs of every job, as lazy DataFrames."""

    sends: DataFrame
    leads: DataFrame
    accounts: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Read the send log, leads and sender accounts stored side by side in ``folder``."""
    return SourceTables(
        sends=read_sends(spark, table_path(folder, SEND_LOG_TABLE)),
        leads=read_leads(spark, table_path(folder, LEADS_TABLE)),
        accounts=read_sender_accounts(spark, table_path(folder, SENDER_ACCOUNTS_TABLE)),
    )

"""Sources and sinks: explicit-schema readers, table writers and merge-based stores."""

from .schemas import CUBE_SCHEMA, LEADS_SCHEMA, SEND_LOG_SCHEMA, SENDER_ACCOUNTS_SCHEMA
from .tables import (
    SourceTables,
    read_leads,
    read_sender_accounts,
    read_sends,
    read_source_tables,
)

__all__ = [
    "CUBE_SCHEMA",
    "LEADS_SCHEMA",
    "SEND_LOG_SCHEMA",
    "SENDER_ACCOUNTS_SCHEMA",
    "SourceTables",
    "read_leads",
    "read_sender_accounts",
    "read_sends",
    "read_source_tables",
]

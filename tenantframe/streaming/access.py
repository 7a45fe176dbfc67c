"""Row-level security for streams of logins and inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tenantframe.operators.sessions import (
    GRANT_COLUMNS,
    LOGIN_ORDER,
    has_read_all_access,
)
from tenantframe.operators.writes import authorize_inserts
from tenantframe.sources.snapshot import BatchId
from tenantframe.sources.table import Table, write_with_quarantine
from tenantframe.streaming.runner import (
    StreamSettings,
    follow,
    start_deduplicated_stream,
)
from tenantframe.streaming.upserts import UpsertTable


class StreamingGrants:
    """Maintains the grant from each session's latest login, even when logins arrive out of order."""

    def __init__(self, table: Table):
        self._sessions = UpsertTable(
            table, ["session_id"], {"latest": F.max, "login_count": F.sum}
        )

    def follow(self, logins: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that upserts the grants from incoming logins."""
        grant = struct(
            *LOGIN_ORDER, "tenant_id", has_read_all_access().alias("read_all")
        )
        grants_df = logins.select(
            "session_id", grant.alias("latest"), lit(1).alias("login_count")
        )
        return follow(grants_df, self._sessions.upsert, settings)

    def read(self) -> DataFrame:
        """Return each session's grant and login count as of the last micro-batch."""
        return self._sessions.read().select(
            "session_id", *(f"latest.{name}" for name in GRANT_COLUMNS), "login_count"
        )


class GuardedIngest:
    """Appends each insert exactly once: to ``accepted`` if the writer is authorized, otherwise to ``quarantine``."""

    def __init__(self, accepted: Table, quarantine: Table, sessions: DataFrame):
        self._accepted = accepted
        self._quarantine = quarantine
        self._sessions = sessions

    def follow(self, writes: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that authorizes and stores the inserts in ``writes``."""
        return start_deduplicated_stream(
            writes.filter("write_kind = 'insert'"), "write_id", self._store, settings
        )

    def read(self) -> DataFrame:
        """Return the union of accepted and quarantined rows, with their ``outcome``."""
        return self._accepted.read().unionByName(self._quarantine.read())

    def _store(self, inserts: DataFrame, batch: BatchId) -> None:
        outcomes_df = authorize_inserts(inserts, self._sessions)
        is_rejected = col("outcome") != "accepted"
        write_with_quarantine(
            outcomes_df,
            is_rejected,
            self._accepted,
            self._quarantine,
            append=True,
            batch=batch,
        )

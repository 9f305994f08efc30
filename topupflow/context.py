"""Run parameters shared by every job.

No operator reads the clock: the run time, the acting user, the request id and
the program name all arrive through a :class:`RunContext`, so a rerun with the
same context gives the same result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# Program name that promotion and retention use both to clear and to log errors.
DEFAULT_PROGRAM = "XTU_TOPUP_PKG"

# Procedure names stored in the error log's current_procedure column.
PROMOTE_PROCEDURE = "PROMOTE_STAGING"
RETENTION_PROCEDURE = "APPLY_RETENTION"


@dataclass(frozen=True)
class RunContext:
    """Time, user, request and program of one job run."""

    as_of: datetime
    user_id: int = 1
    request_id: int = 1
    program: str = DEFAULT_PROGRAM

    def at(self, as_of: datetime) -> "RunContext":
        """The same context at another run time."""
        return replace(self, as_of=as_of)

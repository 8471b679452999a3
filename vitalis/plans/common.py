"""Defaults shared by the job entry points."""

from __future__ import annotations

import datetime as dt

# As-of date of a landed snapshot: the first day not yet complete.  The jobs
# take it as an argument so that no result depends on the wall clock.
SNAPSHOT_AS_OF = dt.date(2025, 3, 1)

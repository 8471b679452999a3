"""Generic DataFrame operators: dedup, calendars, recurrences, as-of and horizon windows,
incremental refresh, grouped least squares and table audits."""

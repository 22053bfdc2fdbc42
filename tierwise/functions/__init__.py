"""Row-level building blocks: functions from columns to a column, made of built-in expressions only."""

"""Readers and writers for input tables, raw deliveries, the run log, exports and stored tables."""

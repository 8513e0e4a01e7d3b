"""Readers and writers: collected tables, page extraction, history, snapshots and exports."""

"""Readers and writers: typed tables, text deliveries, stage snapshots, work folders."""

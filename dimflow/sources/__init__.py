"""Readers and writers: inbound files, landing folders, catalog tables, staging and snapshots."""

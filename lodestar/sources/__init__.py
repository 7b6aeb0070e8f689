"""Readers and writers: declared-schema table loads, delimited text, JSON,
dated snapshots and idempotent date-partition replacement."""

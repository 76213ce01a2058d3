"""Readers and writers: tables, landing zone, silver snapshots and the event table."""

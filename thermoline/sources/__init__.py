"""Readers and writers: input tables, bronze documents, stored tables, CSV exports."""

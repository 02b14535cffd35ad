"""Readers and writers: input tables, CSV releases and stored outputs."""

"""Readers and writers: table folders, broker-layout messages, note files."""

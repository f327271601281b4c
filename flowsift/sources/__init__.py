"""Readers and writers: input tables, flow files, stored tables and report documents."""

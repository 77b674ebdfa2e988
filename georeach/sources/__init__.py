"""Readers and writers: raw tables, CSV hand-off files, block loads, publishing."""

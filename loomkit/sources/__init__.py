"""Readers and writers: the input tables, raw text formats and the text
files the jobs exchange (count files, score files, post CSV)."""

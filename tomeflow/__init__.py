"""Spark jobs for a book shop's order data.

Subpackages: ``sources`` (readers, writers, layouts), ``functions`` (column
expressions), ``operators`` (reusable DataFrame operators), ``plans`` (the
report and load jobs, each a function of a session and a data folder) and
``streaming`` (restartable Structured Streaming jobs).
"""

"""Readers and writers: log tables, text, CSV, message-bus records and JDBC."""

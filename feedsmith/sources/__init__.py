"""Readers and writers: the typed regular feed, raw CSV lines of delivered
files, stored fact tables and relational databases over JDBC."""

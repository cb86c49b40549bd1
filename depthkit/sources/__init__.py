"""Readers for landed tables, spool files and the exchange itself."""

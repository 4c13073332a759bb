"""Readers for landed raw data: tables, CSV exports, JSON pages and fetches."""

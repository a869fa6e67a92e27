"""Readers for the input tables, folders of CSV exports and JSON Lines files."""

"""Readers for the input tables, CSV folders and the web."""

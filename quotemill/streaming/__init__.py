"""Streaming services that incrementally update output tables as new input arrives."""

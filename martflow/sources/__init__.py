"""Readers of the raw tables and streams, and writers of the outputs."""

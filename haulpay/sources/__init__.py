"""Readers and writers for report folders, input tables, CSV sheets and stored results."""

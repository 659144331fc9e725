"""Readers and writers for lake tables, staged files, archives, landed responses and the live API."""

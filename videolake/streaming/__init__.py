"""Structured Streaming jobs over file sources. All of them keep late data and resume after a restart."""

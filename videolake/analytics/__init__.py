"""Reports built from the warehouse table and polled snapshots."""

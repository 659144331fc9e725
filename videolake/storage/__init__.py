"""Storage for job output: shared scratch space and directories with atomic commits."""

"""Data quality checks for records that the pipeline would silently drop, reject or convert to null."""

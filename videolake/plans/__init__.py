"""Pipeline stages from the API to the warehouse: fetch, extract, stage, transform and load."""

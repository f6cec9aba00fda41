"""Read-only job market reports built from the star schema and the source data."""

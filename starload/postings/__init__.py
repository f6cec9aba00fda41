"""The job postings data model: its tables and the transformations from raw data to the star schema."""

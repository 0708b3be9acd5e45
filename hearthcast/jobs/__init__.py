"""End-to-end jobs. Each module's ``run`` takes Parquet or CSV tracker paths; its ``job_*`` takes a data folder."""

"""Readers and writers at the edges of the jobs: raw text, Parquet, JSON, JDBC and stores."""

"""Readers and writers: party tables (CSV or Parquet), JSON reports, model stores."""

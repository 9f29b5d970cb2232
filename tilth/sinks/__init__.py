"""Writers for Parquet tables and keyed JSON document stores."""

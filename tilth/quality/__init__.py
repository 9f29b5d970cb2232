"""Data quality reports on rows dropped by joins, gaps masked by imputation and sensor faults."""

"""Writers: Parquet datasets replaced safely, fact-table layout, publishing and JDBC."""

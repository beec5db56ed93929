"""Writers: the stored table as published Parquet snapshots, and JDBC targets."""

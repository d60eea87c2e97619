"""Writers: Parquet tables, text folders, JDBC tables, the console and topics."""

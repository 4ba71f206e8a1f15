"""Writers: text, Parquet, CSV, JDBC and key-value publication."""

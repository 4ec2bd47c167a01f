"""Sources and sinks: CSV files, warehouse tables, Parquet source tables and topics."""

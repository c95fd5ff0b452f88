"""Sources and sinks: warehouse tables, landing lines and JDBC."""

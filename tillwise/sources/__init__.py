"""Table sources and sinks: folders, catalog databases and JDBC databases."""

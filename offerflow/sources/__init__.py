"""Reading landed tables, API pages, CSV, JSON and JDBC sources, and
writing the matching sinks."""

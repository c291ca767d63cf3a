"""Sources and sinks: declared schemas, table loading, JDBC reads and the run's stores."""

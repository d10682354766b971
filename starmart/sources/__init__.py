"""Sources and sinks: drop folders, input tables, the warehouse table store, seeds, JDBC."""

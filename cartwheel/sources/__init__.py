"""Sources and sinks: extract readers and the snapshot table store."""

"""Sources and sinks: bus records, the JSON-lines archive, the raw log, versioned tables."""

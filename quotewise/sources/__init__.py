"""Sources and sinks: dataset tables, the message topic, the point store."""

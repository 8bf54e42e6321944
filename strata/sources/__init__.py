"""Sources and sinks: table readers, CSV lines, catalog layers and partitioned writes."""

"""Sources and sinks: table scans, CSV files, uploaded exports, layer writers, catalogue."""

"""Sources and sinks: input tables, output tables, the data lake, CSV files and API pages."""

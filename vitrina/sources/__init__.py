"""Sources and sinks: input tables, document collections, CSV and HTTP."""

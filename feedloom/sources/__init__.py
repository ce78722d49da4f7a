"""Sources and sinks: all code that handles file I/O, formats and storage layout."""

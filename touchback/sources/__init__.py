"""Sources and sinks: landed payload tables, hand-kept files and the warehouse."""

"""Sources and sinks: raw table readers, CSV landing loads, catalog publishing and safe replace."""

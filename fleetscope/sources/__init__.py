"""Landing, parsing and storing telemetry and the monitor's tables."""

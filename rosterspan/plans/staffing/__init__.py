"""Match available pilots to standby slots and report on historical staffing performance."""

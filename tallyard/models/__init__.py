"""Models trained on incident data: categories, durations, plant segments, volumes and topics."""

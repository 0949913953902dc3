"""Feed readers, schema checks and result sinks."""

"""Song matching against the track catalog, and processing of its request and response logs."""

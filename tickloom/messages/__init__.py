"""JSON message formats, strict parsing, validation and encoding."""

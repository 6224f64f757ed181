"""Long-running streaming services, each defined by a factory function that returns a ``StreamingService``."""

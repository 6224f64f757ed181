"""Technical features: live and historical computation, and serving from the feature store."""

(epoch_us(ingestion_timestamp) - epoch_us(ts)) / 1e6

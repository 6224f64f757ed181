time_bucket(to_microseconds({{interval_micros}}), $1, TIMESTAMPTZ '1970-01-01 00:00:00+00')

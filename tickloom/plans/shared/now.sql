TIMESTAMPTZ '2026-11-03 20:00:00+00'

abs(a.open - b.open) <= 1e-2 + 1e-9 AND abs(a.high - b.high) <= 1e-2 + 1e-9
AND abs(a.low - b.low) <= 1e-2 + 1e-9 AND abs(a.close - b.close) <= 1e-2 + 1e-9
AND abs(a.volume - b.volume) <= 5e-2 * greatest(abs(a.volume), abs(b.volume), 1)

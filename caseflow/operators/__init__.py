"""Load steps: arrivals, page refusal, dimensions, last arrival per key, upsert, checks, fetch history."""

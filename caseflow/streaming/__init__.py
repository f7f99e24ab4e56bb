"""Landed-page streams: raw landing and the incremental warehouse load."""

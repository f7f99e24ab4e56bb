"""Readers: warehouse tables with explicit schemas, landed JSON pages, the paged HTTP service."""

"""Geocoding of location keys: caching, requests, API calls, responses and audits."""

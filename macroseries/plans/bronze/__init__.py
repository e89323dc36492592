"""Bronze layer: fetch, land and inspect raw snapshots."""

"""Write a run's certificates, scorecard and checksum manifest, and audit archived evidence bundles."""

"""DataFrame operators: ordered scans, windows, lateness, detectors, patterns, joins."""

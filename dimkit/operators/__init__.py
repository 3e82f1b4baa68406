"""DataFrame-to-DataFrame operators: version stamping, change detection, loads, reports."""

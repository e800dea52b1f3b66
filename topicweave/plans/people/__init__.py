"""Jobs that process versioned person records and their salaries."""

"""Jobs that measure and forecast the load on streams and joins."""

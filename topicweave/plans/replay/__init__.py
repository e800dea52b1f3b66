"""Jobs that track offsets, audit consumers and replay offset ranges."""

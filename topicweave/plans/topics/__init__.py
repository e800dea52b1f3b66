"""Jobs that consume topics, parse messages into typed records and write them to tables."""

"""Jobs that write Avro and Parquet using declared schemas."""

"""Readers for Parquet tables, archived topic logs and Kafka brokers."""

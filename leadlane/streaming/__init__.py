"""Structured Streaming jobs over the landing log and the upload lines.

Each micro-batch is a Parquet folder named by its number, so a batch repeated
after a failure loses nothing and adds nothing twice. Readers reduce all
batches to the current rows with an aggregate.
"""

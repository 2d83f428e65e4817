"""Incremental versions of the staging, mart and upsert jobs (Structured Streaming).

Extract files are read as they arrive with the extract's fixed text schema and
go through the same conform and staging functions as the batch jobs. Sinks
are ``foreachBatch`` writers that are idempotent on replay, so a restart from
the checkpoint neither loses nor repeats input.
"""

"""Readers and writers: raw tables, uploaded CSV bodies, keyed feature tables, the
prediction log and the job store that holds fitted state and models."""

"""Streaming jobs that keep a store up to date as data arrives. Each resumes from its checkpoint in the store."""

"""Batch jobs that build, extend, correct and repair the warehouse."""

"""Orchestration of multi-step jobs: the warehouse model DAG and per-step results."""

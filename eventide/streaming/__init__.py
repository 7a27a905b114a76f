"""Structured Streaming runs: micro-batch triggers, fan-out and stateful windows."""

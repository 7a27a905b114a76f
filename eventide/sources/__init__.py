"""Readers for tables, topic logs and captured server-sent-event files."""

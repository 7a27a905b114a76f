"""Writers: keyed tables, topics, HTTP endpoints, relational tables and the console."""

"""DataFrame operators over change feeds, topic logs and metric samples."""

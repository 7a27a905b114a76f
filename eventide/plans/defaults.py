"""Parameters the bundled jobs run with, so repeated runs give identical results."""

import datetime as _dt

# Start time the archive and audit jobs stamp on every row of a run.
RUN_START = _dt.datetime(2024, 3, 18, 0, 0, 7, 100000, tzinfo=_dt.timezone.utc)
# Seed of the archive's random letters.
TOKEN_SEED = 42
# Length of the archive's random letters.
TOKEN_LENGTH = 10

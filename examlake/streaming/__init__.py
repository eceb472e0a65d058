"""Update tables and metrics as files arrive, with exactly-once semantics across restarts."""

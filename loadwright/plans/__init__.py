"""The jobs: reports, loads, replays, audits and metrics over the export and stored tables."""

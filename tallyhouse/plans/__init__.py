"""Multi-step pipelines: the daily run, backfills, restatements, histories and exports."""

"""Command-line interface with one command per job, for cron, an orchestrator or spark-submit."""

"""Structured Streaming versions of the daily jobs: features, alerts, headlines,
sentiment and risk records kept current as data lands, restartable from their
checkpoints."""

"""Training, persistence and scoring of credit default models."""

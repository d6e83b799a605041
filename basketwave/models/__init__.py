"""Statistical models of the panel. Household data is processed in Spark; only model parameters are collected."""

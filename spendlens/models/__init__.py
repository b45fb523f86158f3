"""Statistical models. All data processing runs in Spark; only model parameters are held on the driver."""

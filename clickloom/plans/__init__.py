"""Job execution: scratch storage, configuration, concurrency, results and restartable batches."""

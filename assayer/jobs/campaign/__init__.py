"""Bank marketing campaign jobs: profiling, data preparation and response models."""

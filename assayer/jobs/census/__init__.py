"""Census jobs: parsing, categorical features and income models."""

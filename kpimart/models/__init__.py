"""Statistical models and approximations over the mart. All functions expect facts with non-null values."""

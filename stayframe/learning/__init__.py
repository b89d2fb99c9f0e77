"""Machine learning models and statistical estimates for listing and calendar data."""

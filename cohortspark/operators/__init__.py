"""DataFrame operators for cohorts, features, data quality, statistics and models."""

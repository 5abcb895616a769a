"""DataFrame operators of the feature build, audit, models and evaluation."""

"""DataFrame operators: matching, assembly, feature preparation, statistics, models, evaluation."""

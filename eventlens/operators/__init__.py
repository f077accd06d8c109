"""DataFrame-to-DataFrame operators: indexing, vocabulary, features, models, scoring, metrics."""

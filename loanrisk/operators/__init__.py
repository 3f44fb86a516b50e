"""DataFrame-in, DataFrame-out building blocks: cleaning, features, labels, history, audits, segments, model."""

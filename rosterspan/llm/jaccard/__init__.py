"""An exact Jaccard self-join on word shingles, and near-duplicate removal built on it."""

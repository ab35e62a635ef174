"""Model explainability: local surrogate models, feature ablation and global feature importance."""

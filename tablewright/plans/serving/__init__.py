"""Model service jobs: automated training on the house data, the model registry and user uploads."""

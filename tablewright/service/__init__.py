"""The model service: train and register a model from a keyed table, then score files by model name.

All state is stored under one `home` directory: `registry`, `models/<name>` and `training_predictions/<name>`.
"""

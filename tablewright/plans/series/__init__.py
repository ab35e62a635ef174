"""Jobs for per-user event time series and feature vectors."""

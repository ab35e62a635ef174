"""Jobs for wholesale orders, line items and product reviews."""

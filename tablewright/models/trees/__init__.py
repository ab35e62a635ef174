"""Decision tree training on sparse rows, for gradient boosting and random forests.

MLlib's trees store every feature of every row, are limited to depth 30 and cannot resume training an ensemble. Here,
one level of any number of trees is built in a single aggregation over the non-zero entries, so time and memory scale
with the number of non-zeros rather than the number of features.
"""

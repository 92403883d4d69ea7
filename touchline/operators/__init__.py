"""Reusable building blocks of the jobs.

* `joins`: outer and anti joins that keep null keys out of the shuffle.
* `topk`: ranked top-k lists.
* `ordinals`: gap-free row numbers at any scale.
* `moments`: per-group second moments, confidence ellipses and outlines.
* `categories`: frequency-ranked category codes and their application.
* `regression`: least squares, fit metrics, error summaries and quantiles.
* `splits`: reproducible hash-based train/test splits.
"""

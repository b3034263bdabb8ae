"""Models trained on purchase history.

A model that takes a ``cutoff`` never trains on purchases dated after it, so later purchases can
serve as a holdout set for evaluating its predictions.
"""

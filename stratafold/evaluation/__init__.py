"""Scalable evaluation of binary classifier predictions.

A scores table has the true class ``y`` (0 or 1), the probability ``p`` of class 1 and the
predicted class ``yhat``. Functions evaluate each group defined by ``by`` independently. At least
one grouping column is required, and none may contain nulls. Functions that compare folds take the
columns that identify a run as ``by``, and also expect a ``fold`` column.
"""

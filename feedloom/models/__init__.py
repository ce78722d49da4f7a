"""Models trained on well-populated feeds to impute missing values in other feeds.

Evaluation holds out entire feeds to avoid leakage, because rows from the same feed are highly correlated.
"""

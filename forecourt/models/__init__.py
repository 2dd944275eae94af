"""Models that impute missing values in the reports or forecast future ones.

Each model trains only on data from before a cutoff and returns the actual outcome alongside its
prediction, so it can be evaluated directly on its output.
"""

"""Class-balanced loan default classifiers, trained in a few shared passes over the data.

The study always fits several models on the same rows, so each learner accepts many model
specifications at once. Tasks reduce their rows to partial sums, Spark aggregates them, and only
the model itself is collected to the driver.

Balanced class weights train as if half of all loans defaulted. Scores therefore rank applicants
but overstate their true probability of default.
"""

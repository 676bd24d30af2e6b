"""A/B testing with the user as the unit of randomization.

A unit table has one row per user and `arm` ('control' or 'test') within the grouping keys `by`,
which default to the experiment keys. Add keys to test multiple segments or metrics at once.
Differences are test minus control, tests are two-sided, and undefined results are null.
"""

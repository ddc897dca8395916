"""Cohort measurement log on Spark.

Places each participant's body measurements on the timeline of the group
class (cohort) they attended: the reading nearest the class start, the last
reading per metric and day inside the class window (extended by whole weeks
of leave), fields recovered from device documents that never reached the
readings table, and a limb-muscle-to-weight score.  Every step is a
DataFrame transformation; the whole job for a date or a range of dates is one
lazy Spark plan.
"""

__version__ = "0.1.0"

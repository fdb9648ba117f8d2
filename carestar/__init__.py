"""carestar: a Spark-native warehouse loader and reporting library for clinic exports.

Three raw feeds (staff timesheets, health-activity forms, satisfaction surveys) arrive
as CSV exports. carestar cleans them, checks them export by export, resolves people and
organizations into shared dimensions with dense surrogate keys, loads a seven-table star
schema all-or-nothing, and answers participation, satisfaction, outcome and staff-time
questions over the result. Everything runs as DataFrame plans; see README.md.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

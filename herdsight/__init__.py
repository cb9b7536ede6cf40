"""herdsight: Spark jobs for yearly livestock household survey extracts.

The package merges drifting yearly extracts, profiles and cleans them,
treats outliers, produces grouped reports, builds features and ordered
sequences, and trains, evaluates, saves and applies regression models for
the litres of milk a household sells.  Every job is a DataFrame plan that
Spark distributes; only small fitted statistics ever reach the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

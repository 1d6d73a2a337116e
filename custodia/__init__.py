"""custodia: Spark DataFrame jobs for custody interval histories.

A custody history records who was held where, from when to when. The
package turns raw stint extracts (one row per person per facility stint)
into consistent clean stints and a person-day panel, and derives reports,
network views and models from them. Every job is a composition of Spark
DataFrame operations partitioned by person, so it scales with the cluster.
"""

from custodia.columns import COLUMNS, HistoryColumns, CleaningOptions, PanelOptions

__all__ = ["COLUMNS", "HistoryColumns", "CleaningOptions", "PanelOptions"]

"""matchday: a Spark-native batch engine for football competition data.

Raw feeds (a flat feed, a curated history, and landed provider documents)
are normalised into one event log, resolved into team, player and match
tables by source priority, turned into group standings under configurable
rules, and published as marts, parameterised queries and data-quality
reports. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole chain and the work scales out with the cluster.
"""

__all__ = ["settings"]

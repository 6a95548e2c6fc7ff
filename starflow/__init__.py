"""starflow: a Spark-native dimensional warehouse for incident data.

Loads dimension tables from relational, document and file sources, keys the
keyless landed lines in load order, joins everything into a wide fact table,
and takes arriving JSON files through a checkpointed bronze, silver and gold
stream.  Everything runs on the public DataFrame, Spark SQL and Structured
Streaming APIs.
"""

__version__ = "0.1.0"

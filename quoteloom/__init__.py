"""quoteloom: incremental daily market bars on Spark.

Turns landed vendor quote responses into typed daily open/high/low/close/volume
bars, pads every calendar day of every tracked symbol, adds mid prices and
trailing averages of the close, checks the serving table's rules and loads only
what is new into a Parquet serving table, as batch jobs or Structured
Streaming queries.  Every transform is a DataFrame -> DataFrame function, so
Catalyst plans the whole job and nothing passes through the driver.
"""

__version__ = "0.1.0"

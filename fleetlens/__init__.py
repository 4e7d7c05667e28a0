"""Fleet telematics analytics on Spark.

Operators over three inputs -- raw GPS points, daily driver scores and device
behaviour profiles -- expressed as DataFrame plans so that Catalyst and AQE pick
the physical strategy.  Every operator works on all devices at once, takes its
clock (``as_of``) as a parameter and returns a lazy DataFrame.
"""

from fleetlens.sources.tables import Tables, table_query

__all__ = ["Tables", "table_query"]
